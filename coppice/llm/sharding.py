"""Assign documents to shards using consistent hashing with bounded loads.

Each shard owns many virtual nodes on the ring. A document is assigned to the first shard with
spare capacity, clockwise from its key's hash. No shard exceeds its capacity, and adding a shard
moves few documents other than those assigned to it.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, struct, xxhash64

from coppice.errors import InputError
from coppice.llm.documents import deduplicate_by_doc_id, union_all
from coppice.operators.ordering import with_row_numbers
from coppice.operators.relational import join_lookup
from coppice.sources.folders import checkpoint


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring that caps each shard at `1 + slack` times the average load.

    With no slack, shard sizes differ by at most one.
    """

    n_shards: int
    virtual_nodes: int = 1024
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.n_shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise InputError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ring points and their shards. Each shard is hashed independently."""
        digests = [
            hashlib.shake_128(f"shard {shard}".encode()).digest(8 * self.virtual_nodes)
            for shard in range(self.n_shards)
        ]
        points = np.frombuffer(b"".join(digests), "<i8")
        order = np.argsort(points, kind="stable")
        return points[order], (order // self.virtual_nodes).astype(np.int32)

    def capacities(self, n_rows: int) -> np.ndarray:
        if self.slack:
            return np.full(
                self.n_shards, math.ceil((1 + self.slack) * n_rows / self.n_shards)
            )
        return n_rows // self.n_shards + (
            np.arange(self.n_shards) < n_rows % self.n_shards
        )


def assign_shards(
    docs: DataFrame,
    ring: HashRing,
    key: str = "doc_id",
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return `doc_id`, the `carry` columns, `shard` and `slot`, a zero-based row number per shard.

    Documents with the same `key` form a group, and null is treated as a regular key. Larger groups
    are assigned first, so a group is split only when a shard reaches capacity. Ties are broken by
    key hash, then by id. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    keyed = deduplicate_by_doc_id(docs).select(
        struct("doc_id", *carry).alias("row"), xxhash64(key).alias("position")
    )
    keyed = checkpoint(keyed)
    group_sizes = keyed.groupBy("position").agg(count("*").alias("group_size"))
    pending = join_lookup(
        keyed, group_sizes.filter(col("group_size") > 1), ["position"]
    )
    priority_order = [col("group_size").desc(), xxhash64("position"), col("row.doc_id")]

    n_rows = keyed.count()
    capacities = ring.capacities(n_rows)
    loads = np.zeros(ring.n_shards, np.int64)
    assigned = []
    # Any pass with overflow has filled a shard, and only the overflow rows are retried.
    while not assigned or loads.sum() < n_rows:
        routed = pending.withColumn(
            "to", _next_available_shard(ring, loads, capacities)
        )
        routed = routed.withColumn("shard", col("to.shard"))
        ranked = with_row_numbers(routed, ["shard"], priority_order, "n")
        ranked = checkpoint(ranked.withColumn("slot", col("to.load") + col("n") - 1))
        within_capacity = col("slot") < col("to.capacity")
        assigned.append(ranked.filter(within_capacity).select("row.*", "shard", "slot"))
        pending = ranked.filter(~within_capacity).select(pending.columns)
        for shard, n_routed in ranked.groupBy("shard").count().collect():
            loads[shard] = min(loads[shard] + n_routed, capacities[shard])
    return union_all(assigned)


def write_shards(
    docs: DataFrame, ring: HashRing, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset, partitioned by `shard` and sorted by `slot`.

    Any existing `shard` and `slot` columns are replaced.
    """
    assignments = assign_shards(docs, ring, key)
    sharded = (
        deduplicate_by_doc_id(docs).drop("shard", "slot").join(assignments, "doc_id")
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _next_available_shard(
    ring: HashRing, loads: np.ndarray, capacities: np.ndarray
) -> Column:
    """Return `shard, load, capacity` for the first non-full shard clockwise from `position`."""
    points, point_shards = ring.points()
    has_capacity = (loads < capacities)[point_shards]
    points, point_shards, loads = (
        points[has_capacity],
        point_shards[has_capacity],
        loads.copy(),
    )

    @arrow_udf("shard int, load long, capacity long")
    def route(positions: pa.Array) -> pa.Array:
        shards = point_shards[
            np.searchsorted(points, positions.to_numpy()) % len(points)
        ]
        columns = [shards, loads[shards], capacities[shards]]
        return pa.StructArray.from_arrays(columns, ["shard", "load", "capacity"])

    return route("position")
