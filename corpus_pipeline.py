"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All but the last preserve every column of `docs`, regardless of its name.
Empty input produces empty output. Nulls pass through unless a stage documents otherwise.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from coppice.llm import decontamination, jaccard, packing, secret_scan, toxicity
from coppice.llm.documents import resolve_tokenizer_path
from coppice.llm.queries import PACKING_TOKENIZER, fit_labelled_toxicity
from coppice.session import build_session
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on `sf_dir`'s labelled documents.

    Predictions depend only on the text, so duplicate rows are all kept or all dropped.
    """
    return toxicity.remove_toxic(
        docs, fit_labelled_toxicity(spark, sf_dir), rejected=["toxic"]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Texts with no words never match and are kept. Duplicate rows are kept once, and rows with a
    null ID are dropped.
    """
    return jaccard.remove_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update `n_chars`, keeping every row."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its tokens, checksum and position in a sequence.

    Null or empty text yields only the end token. `packing.build_sequences` concatenates the chunks.
    """
    chunks = packing.pack_documents(
        docs, packing.PackingConfig(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, each reading the previous stage's Parquet output.

    Stage outputs are written to a new directory under `spark.checkpoint.dir`.
    """
    work_dir = work_folder(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{work_dir}/{name}")
        df = spark.read.parquet(f"{work_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
