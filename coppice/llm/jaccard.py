"""Group near-duplicate documents by Jaccard similarity of word shingles, with no false negatives.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
Identical shingle sets are deduplicated first, and sets that provably cannot reach the threshold
are pruned, so only the remaining candidates are materialized as tokens and joined by signature trees.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from coppice.errors import InputError
from coppice.functions.text import named
from coppice.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    window_hashes,
)
from coppice.llm.components import connected_components
from coppice.llm.documents import (
    broadcast_if_small,
    checkpoint_and_release,
    deduplicate_by_doc_id,
)
from coppice.llm.set_join import min_required_overlap, build_similarity_edges
from coppice.llm.texts import (
    LOWERCASE_TRANSLATION,
    Columns,
    to_list_array,
    apply_text_udf,
    split_words,
)
from coppice.operators.relational import join_lookup
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

# Probe sampling rate, as a multiple of the largest unshared shingle fraction that allows a match.
PROBE_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words, and the minimum Jaccard similarity that links two documents."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InputError(
                "a shingle needs a word, and a threshold lies above 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` per document, plus `n_links` if `count_links`.

    `component_id` is the minimum id in the document's connected component, and `n_links` is the
    number of other documents directly linked to it. A text shorter than the shingle size is a single
    shingle. A null text, or one without words, has no shingles and no links. Rows with a null id are
    dropped and the rest are deduplicated by id.
    """
    docs = repartition_if_small(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), "doc_id"
    )
    summaries = docs.select("doc_id", _summarize_shingles(similarity).alias("summary"))
    summaries = checkpoint(summaries.select("doc_id", "summary.*"))
    distinct_sets = checkpoint(
        summaries.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").cast("long").alias("node"), count("*").alias("weight"))
    )
    candidates = checkpoint_and_release(
        _filter_candidates(distinct_sets, summaries, similarity.fraction)
    )
    sets = docs.join(
        broadcast_if_small(candidates), col("doc_id") == col("node")
    ).select("node", "weight", _build_shingle_array(similarity).alias("tokens"))
    edges = build_similarity_edges(checkpoint(sets), similarity.fraction, count_links)

    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    linked_sets = (
        distinct_sets.join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            coalesce("root", "node").alias("component_id"),
            (col("weight") - 1 + coalesce("n_partners", lit(0))).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    groups = join_lookup(summaries.drop("probes"), linked_sets, ["digest"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return groups if count_links else groups.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each `similar_groups` group, with all its columns."""
    groups = similar_groups(docs, similarity, count_links=False)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    duplicate_ids = broadcast_if_small(checkpoint_and_release(duplicate_ids))
    deduplicated = deduplicate_by_doc_id(docs).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select(*map(named, docs.columns))


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, with per-text offsets."""
    words = split_words(texts, LOWERCASE_TRANSLATION)
    pad_lengths = np.where(
        words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0
    )
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    n_windows = np.maximum(words.counts + pad_lengths - shingle_size + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(words.counts + pad_lengths)[:-1], n_windows
    )
    hashes = window_hashes(padded, shingle_size)[starts].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][n_windows > 0]] = True
    return hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def _summarize_shingles(similarity: SimilarityConfig) -> Column:
    """Compute each shingle set's size, digest and probes (shingles in a fixed set of hash buckets)."""
    shingle_size = similarity.shingle_words
    probe_cutoff = PROBE_MARGIN * (1 - similarity.threshold) * 256

    def summarize(texts: pa.Array) -> Columns:
        hashes, offsets = _hash_shingles(texts, shingle_size)
        is_probe = (hashes & 255) < probe_cutoff
        digests = [
            hashlib.sha256(doc_hashes).digest()[:16]
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests),
            "probes": to_list_array(
                lengths_to_offsets(row_sums(is_probe, offsets)), hashes[is_probe]
            ),
        }

    return apply_text_udf(
        summarize, "n_shingles long, digest binary, probes array<long>", "text"
    )


def _build_shingle_array(similarity: SimilarityConfig) -> Column:
    shingle_size = similarity.shingle_words

    def compute_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = _hash_shingles(texts, shingle_size)
        return {"tokens": to_list_array(offsets, hashes)}

    return apply_text_udf(compute_shingles, "tokens array<long>", "text")["tokens"]


def _filter_candidates(
    distinct_sets: DataFrame, summaries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets that can still reach the threshold after excluding their unshared probes."""
    duplicate_ids = summaries.select("doc_id").join(
        distinct_sets, expr("doc_id = node"), "left_anti"
    )
    unshared_counts = (
        summaries.join(
            broadcast_if_small(checkpoint_and_release(duplicate_ids)),
            "doc_id",
            "left_anti",
        )
        .select("doc_id", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("doc_id").alias("node"), count("*").alias("n_holders"))
        .filter(col("n_holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )
    size = col("n_shingles")
    is_candidate = size - coalesce("n_unshared", lit(0)) >= min_required_overlap(
        size, threshold
    )
    return (
        distinct_sets.join(unshared_counts, "node", "left")
        .filter(is_candidate)
        .select("node", "weight")
    )
