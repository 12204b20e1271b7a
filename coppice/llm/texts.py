"""Process text within a task as bytes or dictionary-encoded words, in chunks of a few megabytes.

These helpers never allocate a Python object per word. Null texts are treated as empty strings.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.arrays import (
    hash64,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
)

CHUNK_BYTES = 4 * 1024 * 1024
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte translation tables to apply before splitting on ASCII whitespace.
IDENTITY_TRANSLATION = bytes(range(256))
LOWERCASE_TRANSLATION = IDENTITY_TRANSLATION.lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TRANSLATION
)

Columns = Mapping[str, np.ndarray | pa.Array]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, where text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_row_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        data, offsets = as_bytes(self.distinct)
        return row_sums(byte_hashes(data, offsets), offsets)[self.codes]


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: bytes | np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. Inverse of `as_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def byte_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each byte with its position in its word. Sum the results to hash a word or prefix."""
    return hash64(concat_ranges(0, np.diff(offsets)) << 8 | data)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def split_words(
    texts: pa.Array, translation: bytes = IDENTITY_TRANSLATION
) -> EncodedWords:
    """Apply the byte translation table, then split each text on ASCII whitespace."""
    data, byte_offsets = as_bytes(texts)
    translated = from_bytes(
        data.tobytes().translate(translation), byte_offsets, pa.large_string()
    )
    splits = pc.ascii_split_whitespace(translated)
    is_empty = pc.binary_length(splits.values).to_numpy() == 0
    encoded = splits.values.filter(~is_empty).dictionary_encode()
    split_offsets = splits.offsets.to_numpy()
    word_offsets = split_offsets - np.searchsorted(
        np.flatnonzero(is_empty), split_offsets
    )
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def lookup_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if missing. `words` must be distinct.

    The hash table is built from the words, so its size does not depend on the vocabulary.
    """
    matches = (
        pc.index_in(vocabulary, words.cast(vocabulary.type)).fill_null(-1).to_numpy()
    )
    indices = np.full(len(words), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def to_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array | Columns
) -> pa.Array:
    """Build an Arrow list array from offsets and values. Named columns yield lists of structs."""
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(offsets, values)


def apply_text_udf(
    func: Callable[..., Columns], schema_ddl: str, *columns: Column | str
) -> Column:
    """Apply `func` to chunks of `columns` as an Arrow UDF that returns one struct per row.

    The first column must contain the text. The UDF is marked nondeterministic only to keep the
    optimizer from duplicating it during filter pushdown.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(*arrays: pa.Array) -> pa.Array:
        results = _iter_result_batches(func, arrays, arrow_schema, CHUNK_BYTES)
        return pa.concat_arrays([result.to_struct_array() for result in results])

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_chunks, spark_schema).asNondeterministic()(*columns)


def map_text_chunks(
    func: Callable[..., Columns],
    schema_ddl: str,
    df: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`, producing any number of rows per chunk.

    The first column must contain the text.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_result_batches(
                func, batch.columns, arrow_schema, chunk_bytes
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_chunks, spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Each batch has several off-heap copies."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def _iter_result_batches(
    func: Callable[..., Columns],
    arrays: list[pa.Array],
    schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the result of `func` for each chunk.

    Texts are never split, so a chunk may exceed `chunk_bytes` by up to the size of its last text.
    """
    sizes = pc.binary_length(arrays[0]).fill_null(0).to_numpy()
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        result = func(*[array[start:end] for array in arrays])
        yield pa.record_batch({name: result[name] for name in schema.names}).cast(
            schema
        )
        _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
