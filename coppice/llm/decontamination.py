"""Detect benchmark text in documents to keep evaluation data out of the training set.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
is 13 consecutive words of a benchmark item, or the whole item if it is shorter. The windows are
broadcast so that documents can be searched within their partitions, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from coppice.llm.arrays import count_pairs, concat_ranges, lengths_to_row_indices
from coppice.llm.shared import BroadcastHandle
from coppice.llm.texts import (
    ALPHANUMERIC_TRANSLATION,
    Columns,
    to_list_array,
    apply_text_udf,
    lookup_vocabulary_indices,
    split_words,
)
from coppice.llm.wu_manber import PatternSet
from coppice.operators.ordering import with_running_totals
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
PART_BYTES = 16 * 1024 * 1024


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, spans, item_ids, contaminated` per row, including duplicates.

    A word is a hit if it falls inside any window match. `spans` lists the `start` and exclusive
    `end` of runs of hits, and may contain overlaps. `item_ids` holds the distinct ids of the
    matched benchmark items, as sorted strings. A document is contaminated if it has hits and they
    make up at least `threshold_percent` of its words.

    Null and empty texts have no words, in either input. An item with a null id produces hits but
    is not listed. A benchmark larger than `PART_BYTES` is processed in chunks, one pass per chunk.
    """
    overlap = _annotate_overlap(
        docs.select("doc_id", "text"), benchmark, window_size, threshold_percent
    )
    return overlap.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that `compute_benchmark_overlap` flags as contaminated, keeping all columns."""
    return (
        _annotate_overlap(docs, benchmark, window_size, threshold_percent)
        .filter(~col("contaminated"))
        .select("row.*")
    )


class _BenchmarkIndex:
    """Index of benchmark windows encoded as word codes, with one pattern set per window length."""

    def __init__(self, items: pa.Table, window_size: int) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
        self.vocabulary = words.distinct
        self.item_ids = items["item_id"].combine_chunks()
        self.pattern_sets = []
        lengths = np.minimum(words.counts, window_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], n_windows)
            item_indices = lengths_to_row_indices(n_windows)
            self.pattern_sets.append(
                PatternSet(words.codes, starts, item_indices, length)
            )

    def find(self, texts: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC_TRANSLATION)
        # Append an out-of-vocabulary sentinel to each text so matches cannot span documents.
        codes = lookup_vocabulary_indices(self.vocabulary, words.distinct)[words.codes]
        symbols = np.insert(codes, words.bounds[1:], -1)
        row_indices = np.arange(len(texts) + 1)
        offsets = words.bounds + row_indices

        is_hit = np.zeros(len(symbols), bool)
        matched_docs = [row_indices[:0]]
        matched_items = [row_indices[:0]]
        for patterns in self.pattern_sets:
            positions, pattern_ids = patterns.search(symbols)
            for i in range(patterns.length):
                is_hit[positions + i] = True
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            doc_indices, pattern_ids, _ = count_pairs(doc_indices, pattern_ids)
            labels, match_indices = patterns.labels_of(pattern_ids)
            matched_docs.append(doc_indices[match_indices])
            matched_items.append(labels)
        matched_docs, matched_items, _ = count_pairs(
            np.concatenate(matched_docs), np.concatenate(matched_items)
        )

        starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        return {
            "n_words": words.counts,
            "spans": to_list_array(
                span_offsets, {"start": starts - doc_starts, "end": ends - doc_starts}
            ),
            "item_ids": to_list_array(
                np.searchsorted(matched_docs, row_indices),
                self.item_ids.take(matched_items),
            ),
        }


def _annotate_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int, threshold_percent: int
) -> DataFrame:
    annotated = repartition_if_small(docs, "doc_id").select(
        struct("*").alias("row"), array().alias("spans"), array().alias("item_ids")
    )
    for chunk_index, items in enumerate(_iter_benchmark_chunks(benchmark)):
        benchmark_index = BroadcastHandle(
            docs.sparkSession, _BenchmarkIndex(items, window_size)
        )
        with_matches = (checkpoint(annotated) if chunk_index else annotated).withColumn(
            "found", _find_matches(benchmark_index)
        )
        annotated = with_matches.select(
            "row",
            "found.n_words",
            sort_array(concat("spans", "found.spans")).alias("spans"),
            sort_array(array_union("item_ids", "found.item_ids")).alias("item_ids"),
        )
    n_hit = col("n_hit")
    return annotated.withColumns(
        {
            "n_hit": _count_covered_positions(col("spans")),
            "item_ids": array_compact("item_ids"),
        }
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words")),
    )


def _iter_benchmark_chunks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items in chunks that exceed `PART_BYTES` by at most one item."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    with_offsets = with_running_totals(
        items.distinct(), [], ["item_id", "text"], {"end": item_bytes}
    )
    chunked = with_offsets.withColumn(
        "part", floor((col("end") - item_bytes) / PART_BYTES)
    )
    for chunk_id in sorted(
        row.part for row in chunked.select("part").distinct().collect()
    ) or [0]:
        yield chunked.filter(col("part") == chunk_id).select(
            "item_id", "text"
        ).toArrow()


def _find_matches(benchmark_index: BroadcastHandle[_BenchmarkIndex]) -> Column:
    schema = "n_words long, spans array<struct<start long, end long>>, item_ids array<string>"
    return apply_text_udf(
        lambda texts: benchmark_index.value.find(texts), schema, "row.text"
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. `spans` must be sorted by start."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["total"]
