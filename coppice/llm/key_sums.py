"""Sum counts by 64-bit key across all blocks of a corpus, and return each block its keys' sums.

Keys are range-partitioned by hash. A block sends one sorted array to each partition and receives
one back, so no table is broadcast and even a hot key is sent only once per block.
The arrays are compressed, since most counts are small and the sums are stored until all are known.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.arrays import lengths_to_offsets, factorize_hashes, run_start_mask

REQUEST_SCHEMA = "block long, part long, keys binary, counts binary"
RESPONSE_SCHEMA = "block long, part long, sums binary, is_chosen binary"

_CODEC, _SIZE_BYTES = "zstd", 4


class BlockSums(NamedTuple):
    """One row of sums per key in a block. `is_chosen` is true in exactly one block for each key."""

    values: np.ndarray
    is_chosen: np.ndarray


class KeySumExchange(NamedTuple):
    """An exchange of counts over `n_parts` partitions. Sums must fit the integer dtype `kind`."""

    n_parts: int
    kind: np.dtype

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of the partition that aggregates each key."""
        return ((keys >> 32) * self.n_parts >> 32).view(np.int64)

    def requests(
        self, block_id: int, keys: np.ndarray, counts: list[np.ndarray]
    ) -> pa.Table:
        """Build a block's `REQUEST_SCHEMA` rows from its sorted distinct keys and count columns."""
        partition_ids = self.parts(keys)
        starts = np.flatnonzero(run_start_mask(partition_ids))
        offsets = np.append(starts, len(keys))
        rows = np.column_stack([column.astype(self.kind) for column in counts])
        return pa.table(
            {
                "block": np.full(len(starts), block_id),
                "part": partition_ids[starts],
                "keys": _split_and_compress(keys, offsets),
                "counts": _split_and_compress(rows, offsets),
            }
        )

    def replies(self, requests: DataFrame) -> DataFrame:
        """Sum the counts by key and return one `RESPONSE_SCHEMA` row per request."""

        def aggregate_partition(partition: pa.Table) -> pa.Table:
            # Sort so that a retried task chooses the same blocks.
            partition = partition.sort_by("block")
            keys_by_block = _decompress_arrays(partition["keys"], np.uint64)
            keys = np.concatenate(keys_by_block)
            offsets = lengths_to_offsets(
                [len(block_keys) for block_keys in keys_by_block]
            )
            counts = decompress_ints(partition["counts"], self.kind).reshape(
                len(keys), -1
            )
            _, codes, unique_indices = factorize_hashes(keys)
            is_chosen = np.zeros(len(keys), bool)
            is_chosen[unique_indices] = True
            sums = [np.bincount(codes, column).astype(self.kind) for column in counts.T]
            return pa.table(
                {
                    "block": partition["block"],
                    "part": partition["part"],
                    "sums": _split_and_compress(
                        np.column_stack(sums).take(codes, 0), offsets
                    ),
                    "is_chosen": _split_and_compress(is_chosen, offsets),
                }
            )

        return requests.groupBy("part").applyInArrow(
            aggregate_partition, RESPONSE_SCHEMA
        )

    def read(self, responses: pa.Table) -> BlockSums:
        """Decode the responses for one block, in the order of its keys."""
        responses = responses.sort_by("part")
        is_chosen = decompress_ints(responses["is_chosen"], bool)
        return BlockSums(
            decompress_ints(responses["sums"], self.kind).reshape(len(is_chosen), -1),
            is_chosen,
        )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so that the high bytes of small or sorted values form runs.

    Planes above the highest set bit are omitted.
    """
    flat = values.ravel().view(f"<u{values.itemsize}")
    n_planes = max(-(-int(flat.max(initial=0)).bit_length() // 8), 1)
    planes = (
        flat.view(np.uint8).reshape(-1, values.itemsize).T[:n_planes].copy().ravel()
    )
    header = len(flat).to_bytes(_SIZE_BYTES) + n_planes.to_bytes()
    return header + pa.compress(planes, _CODEC, asbytes=True)


def decompress_ints(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Decompress a column of `compress_ints` payloads into one concatenated array."""
    return np.concatenate(_decompress_arrays(column, dtype))


def _decompress_arrays(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> list[np.ndarray]:
    arrays, itemsize = [], np.dtype(dtype).itemsize
    for payload in column.to_pylist():
        n_values = int.from_bytes(payload[:_SIZE_BYTES])
        n_planes = payload[_SIZE_BYTES]
        data = pa.decompress(payload[_SIZE_BYTES + 1 :], n_values * n_planes, _CODEC)
        buffer = np.zeros(n_values * itemsize, np.uint8)
        for byte_index, plane in enumerate(
            np.frombuffer(data, np.uint8).reshape(n_planes, n_values)
        ):
            buffer[byte_index::itemsize] = plane
        arrays.append(buffer.view(dtype))
    return arrays


def _split_and_compress(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [compress_ints(rows[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )
