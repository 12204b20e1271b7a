"""Pack tokenized documents into as few training sequences as possible, splitting only long ones."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from coppice.llm.arrays import lengths_to_offsets, concat_ranges, lengths_to_row_indices
from coppice.llm.bin_search import best_fit_decreasing, refine_packing
from coppice.llm.documents import deduplicate_by_doc_id
from coppice.llm.shared import BroadcastHandle
from coppice.llm.texts import Columns, from_bytes, map_text_chunks
from coppice.llm.tokenizing import Encoder
from coppice.sources.frames import repartition_if_small

TOKEN_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `tokenizer_path` is a `tokenizers` file read only on the client.

    Pieces are hash-partitioned into groups of up to roughly `group_size`, which are packed in
    parallel. Each group can leave one sequence underfilled, wasting about one in several thousand.
    """

    tokenizer_path: str
    capacity: int = 2048
    end_id: int = 0
    group_size: int = 16_384


def pack_documents(
    docs: DataFrame, config: PackingConfig, carry: Column | str = "tokens"
) -> DataFrame:
    """Return one row per packed piece: `doc_id, piece, start, length, tokens, sequence_id, offset`.

    `end_id` is appended to each document's token ids, so a null or empty text has only that id.
    Only documents longer than a sequence are split. `tokens` holds little-endian uint32 ids.
    To plan a packing without shuffling the tokens, pass a replacement column as `carry`.

    Rows with a null id are dropped and the rest are deduplicated by id. Pieces of equal length
    are assigned in id order, so the result does not depend on input order or partitioning.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    expected_pieces = n_docs + (n_bytes or 0) // config.capacity
    pieces = _tokenize_and_split(repartition_if_small(docs, "doc_id"), config)
    projected = pieces.select("doc_id", "piece", "start", "length", carry)
    return _assign_sequences(
        projected, expected_pieces // config.group_size + 1, config.capacity
    )


def build_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `tokens`, `doc_ids` and `lengths` per sequence."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "tokens"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(docs: DataFrame, config: PackingConfig) -> DataFrame:
    tokenizer_json = Path(config.tokenizer_path).read_text(encoding="utf-8")
    encoder = BroadcastHandle(docs.sparkSession, Encoder(tokenizer_json))
    capacity, end_id = config.capacity, config.end_id

    def split_into_pieces(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        token_ids, offsets = encoder.value.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
            TOKEN_DTYPE, copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        row_indices = lengths_to_row_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        return {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "tokens": from_bytes(
                token_ids,
                lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize,
                pa.large_binary(),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return map_text_chunks(split_into_pieces, schema, docs.select("text", "doc_id"))


def _assign_sequences(pieces: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Assign each piece a sequence id and offset, packing one group per partition.

    Each piece appears twice: first with its payload (the last column) set to null, then in full.
    This lets a task plan from the lengths alone and then stream the tokens batch by batch.
    """
    columns = pieces.columns
    has_payload = col("is_whole")
    group_id = pmod(xxhash64("doc_id", "piece"), lit(n_groups)).cast("int")
    duplicated = pieces.withColumn("is_whole", explode(lit([False, True])))
    duplicated = duplicated.withColumns(
        {columns[-1]: when(has_payload, pieces[-1]), "group": group_id}
    )
    sorted_pieces = duplicated.repartitionById(n_groups, "group").sortWithinPartitions(
        "is_whole", "doc_id", "piece"
    )
    schema = StructType(list(duplicated.select(columns).schema))
    pack_group = partial(_pack_partition, n_groups=n_groups, capacity=capacity)
    return sorted_pieces.mapInArrow(
        pack_group, schema.add("sequence_id", "long").add("offset", "long")
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], n_groups: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    lengths, assignments = [], None
    for batch in batches:
        n_metadata_rows = batch["is_whole"].false_count
        lengths += batch["length"][:n_metadata_rows].to_pylist()
        if n_metadata_rows == len(batch):
            continue
        if assignments is None:
            bins, offsets = _plan_packing(np.array(lengths), capacity)
            assignments = np.stack(
                [bins * n_groups + batch["group"][0].as_py(), offsets]
            )
        payload_batch = batch.slice(n_metadata_rows).drop_columns(["is_whole", "group"])
        (sequence_ids, offsets), assignments = np.split(
            assignments, [len(payload_batch)], axis=1
        )
        assigned_batch = payload_batch.append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield assigned_batch.append_column("offset", pa.array(offsets))


def _plan_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset within it, preserving input order within each bin."""
    bins = refine_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    starts = lengths_to_offsets(lengths[order])[:-1]
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    return bins, offsets
