"""Queries that run the corpus operators with production settings on a data folder's tables.

They read `documents`, `labels` and `benchmark`, and return a summary of each document's results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from coppice.llm import (
    decontamination,
    jaccard,
    language,
    likelihood,
    packing,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from coppice.llm.documents import fold_from_doc_id, resolve_tokenizer_path
from coppice.llm.lattice import read_vocabulary
from coppice.sources.frames import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_folder, "documents")
    config = packing.PackingConfig(resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_documents(
        docs, config, carry=crc32("tokens").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash for base kinds.

    Spans of base kinds cover the whole match, so an assignment's span starts at its keyword.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_folder, "documents")
    return secret_scan.find_secrets(docs, whole_matches=base_kinds).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_folder, "documents")
    held_out = fold_from_doc_id(3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.fit_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign eight shards whose row counts differ by at most one, co-locating identical texts."""
    text = coalesce("text", lit(""))
    summary_cols = [
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    ]
    docs = read_table(spark, data_folder, "documents")
    assignments = sharding.assign_shards(
        docs, sharding.HashRing(8), key="text", carry=summary_cols
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_likelihoods(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, holding out 10%."""
    docs = read_table(spark, data_folder, "documents")
    vocabulary = read_vocabulary(resolve_tokenizer_path(SCORING_VOCABULARY))
    return likelihood.score_documents(
        docs, vocabulary, held_out=fold_from_doc_id(10) == 0
    )


def document_toxicity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's toxicity flag and its toxicity and spam probabilities."""
    docs = read_table(spark, data_folder, "documents")
    scored = toxicity.score_toxicity(docs, fit_labelled_toxicity(spark, data_folder))
    is_toxic = col("toxic_probability") > toxicity.THRESHOLD
    return scored.select(
        "doc_id", is_toxic.alias("toxic"), "toxic_probability", "spam_probability"
    )


def near_copy_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find near-duplicate groups and links at a 0.85 Jaccard threshold on four-word shingles."""
    docs = read_table(spark, data_folder, "documents")
    return jaccard.similar_groups(
        docs, jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's text metrics, perplexities and quality filter result."""
    return quality.evaluate_quality(read_table(spark, data_folder, "documents"))


def fit_labelled_toxicity(
    spark: SparkSession, data_folder: str
) -> toxicity.ToxicityModel:
    """Train a classifier chain on `labels`: first spam (a quality of 0), then toxicity."""
    docs, labels = (
        read_table(spark, data_folder, name) for name in ("documents", "labels")
    )
    targets = labels.select("doc_id", (1 - col("quality")).alias("spam"), "toxic")
    return toxicity.fit_toxicity(docs, targets, ["spam", "toxic"])
