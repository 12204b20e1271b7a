"""Balance two classes with synthetic rows (SMOTE; Chawla et al., 2002).

Each synthetic row is interpolated between a minority-class row and one of its nearest neighbours
in that class. Neighbour search runs within cells of bounded size to avoid comparing all pairs.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from coppice.errors import InputError
from coppice.operators.ordering import with_row_numbers
from coppice.operators.relational import top_n_per_group, join_lookup
from coppice.operators.trees import as_lists, as_matrix
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small
from coppice.tasks import SEED

N_NEIGHBOURS = 5
ROWS_PER_CELL = 2048
PIVOTS_PER_CELL = 16
N_PARTITIONINGS = 4
# Oversized cells are salted into parts of about this many rows for pivot assignment.
ROWS_PER_PART = 8192


def generate_smote_rows(
    vectors: DataFrame, class_sizes: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Generate the minority-class rows needed to balance a `key, label, vector` DataFrame.

    Returns a 0-based `synthetic_id`, `label`, `base_key`, `neighbour_key`, `gap` and `vector`. The
    base, neighbour and gap come from hashes of the id, so the result is independent of input order.
    """
    if len(class_sizes) != 2 or min(class_sizes.values()) <= N_NEIGHBOURS:
        raise InputError(
            f"oversampling needs two classes of at least {N_NEIGHBOURS + 1} rows each"
        )
    (n_minority, label), (n_majority, _) = sorted(
        (n, label) for label, n in class_sizes.items()
    )
    minority_df = with_row_numbers(
        vectors.filter(col("label") == label), [], ["key"], "row"
    )
    minority_df = checkpoint(
        repartition_if_small(minority_df.select("row", "key", "vector"), "row")
    )

    def seeded_hash(salt: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), lit(salt), "id"), 11)

    ids_df = vectors.sparkSession.range(n_majority - n_minority)
    base_df = checkpoint(
        minority_df.join(
            nearest_neighbours(minority_df, N_NEIGHBOURS, seed), "row", "left"
        )
    )
    sampled_df = join_lookup(
        ids_df.withColumn("row", seeded_hash("base") % n_minority + 1),
        base_df,
        ["row"],
        "inner",
    )
    sampled_neighbour = get(
        "neighbours", (seeded_hash("neighbour") % size("neighbours")).cast("int")
    )
    # Fall back to the next row if a row had no neighbours in any of its cells.
    neighbour = coalesce(sampled_neighbour, col("row") % n_minority + 1)
    pairs_df = sampled_df.select(
        "id", struct("key", "vector").alias("base"), neighbour.alias("row")
    )
    pairs_df = pairs_df.withColumn("gap", seeded_hash("gap") / 2.0**53).join(
        minority_df, "row"
    )
    interpolated = zip_with(
        "base.vector", "vector", lambda a, b: a + col("gap") * (b - a)
    )
    return pairs_df.select(
        col("id").alias("synthetic_id"),
        lit(label).alias("label"),
        col("base.key").alias("base_key"),
        col("key").alias("neighbour_key"),
        "gap",
        interpolated.alias("vector"),
    )


def nearest_neighbours(points: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Find up to `count` approximate nearest `neighbours` per `row` by `vector`, nearest first.

    Points are partitioned into cells several times independently. A true neighbour is missed only
    if it falls in a different cell from the row in every partitioning.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("row")
        row_ids = cell["row"].to_numpy()
        vectors = as_matrix(cell["vector"].combine_chunks())
        distances = 2 * vectors @ vectors.T
        np.subtract(np.square(vectors).sum(1), distances, out=distances)
        np.fill_diagonal(distances, np.inf)
        n_neighbours = min(count, len(row_ids) - 1)
        nearest_idx = np.argpartition(distances, n_neighbours)[:, :n_neighbours]
        sq_distances = np.square(vectors[nearest_idx] - vectors[:, None]).sum(2)
        result = {
            "row": row_ids,
            "other": as_lists(row_ids[nearest_idx]),
            "distance": as_lists(sq_distances),
        }
        return pa.table(result).slice(0, len(row_ids) if n_neighbours else 0)

    cells = _cells(points, seed).groupBy("cell")
    candidates_df = cells.applyInArrow(
        search_cell, "row long, other array<long>, distance array<double>"
    )
    sorted_ids = sort_array(flatten(collect_list(arrays_zip("distance", "other"))))[
        "other"
    ]
    nearest_ids = F.slice(array_distinct(sorted_ids), 1, count)
    return candidates_df.groupBy("row").agg(nearest_ids.alias("neighbours"))


def _cells(points: DataFrame, seed: int) -> DataFrame:
    """Assign each point to a `cell` of at most `ROWS_PER_CELL` points, once per partitioning.

    Oversized cells are split by assigning each point to its nearest random pivot. Ties are broken
    by hash, so large groups of identical points are split too.
    """
    root_cells = array(*[xxhash64(lit(seed), lit(n)) for n in range(N_PARTITIONINGS)])
    pending_df = points.select("row", "vector", explode(root_cells).alias("cell"))
    assigned_df = pending_df.limit(0)

    def build_tie_break_key(pivot: Column) -> Column:
        child_cell = xxhash64("cell", pivot)
        return struct(xxhash64(child_cell, "row"), child_cell.alias("cell"))

    n_parts = ceil(col("count") / ROWS_PER_PART).alias("n_parts")
    nearest_cell = array_min(transform("tied", build_tie_break_key))["cell"].alias(
        "cell"
    )

    while True:
        sizes_df = pending_df.groupBy("cell").count()
        oversized_df = checkpoint(
            sizes_df.filter(col("count") > ROWS_PER_CELL).select("cell", n_parts)
        )
        if oversized_df.isEmpty():
            return assigned_df.unionByName(pending_df)
        assigned_df = assigned_df.unionByName(
            join_lookup(pending_df, oversized_df, ["cell"], "left_anti")
        )
        pending_df = checkpoint(
            _with_nearest_pivots(pending_df, oversized_df).select(
                "row", "vector", nearest_cell
            )
        )


def _with_nearest_pivots(points: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Return the points in oversized cells, with the row ids of their nearest pivots in `tied`.

    A cell's pivots are replicated to each of its `n_parts` rather than to every point.
    """

    def assign_pivots(part: pa.Table) -> pa.Table:
        is_pivot = part["is_pivot"].to_numpy()
        pivots = part.filter(is_pivot)
        members = part.filter(~is_pivot)
        pivot_ids = as_lists(pivots["row"].to_numpy()[None])
        pivot_values = as_lists(
            as_matrix(pivots["vector"].combine_chunks()).reshape(1, -1)
        )
        tied = _nearest_pivots(
            part["vector"].combine_chunks(), pivot_ids, pivot_values
        ).filter(~is_pivot)
        vectors = members["vector"].cast(pa.list_(pa.float64()))
        return pa.table(
            {
                "row": members["row"],
                "vector": vectors,
                "cell": members["cell"],
                "tied": tied,
            }
        )

    pivots_df = top_n_per_group(
        points, ["cell"], [xxhash64("cell", "row")], PIVOTS_PER_CELL
    )
    part_ids = explode(sequence(lit(0), col("n_parts") - 1))
    pivots_df = (
        pivots_df.drop("place").join(oversized_df, "cell").withColumn("part", part_ids)
    )
    members_df = join_lookup(points, oversized_df, ["cell"], "inner").withColumns(
        {"part": pmod(xxhash64("row"), "n_parts"), "is_pivot": lit(False)}
    )
    parts = members_df.unionByName(pivots_df.withColumn("is_pivot", lit(True))).groupBy(
        "cell", "part"
    )
    return parts.applyInArrow(
        assign_pivots, "row long, vector array<double>, cell long, tied array<long>"
    )


def _nearest_pivots(
    vectors: pa.Array, pivot_ids: pa.Array, pivot_values: pa.Array
) -> pa.Array:
    """Return the row ids of each vector's nearest pivots, including ties.

    `pivot_values` holds the flattened pivot vectors. A single pivot list is broadcast to all vectors.
    """
    row_ids = as_matrix(pivot_ids)
    points = as_matrix(vectors)
    pivots = as_matrix(pivot_values).reshape(*row_ids.shape, -1)
    distances = np.zeros((len(points), row_ids.shape[1]))
    row_ids = np.broadcast_to(row_ids, distances.shape)
    for dim in range(points.shape[1]):
        distances += np.square(points[:, dim, None] - pivots[:, :, dim])
    min_distance = np.fmin.reduce(distances, 1, keepdims=True)
    is_nearest = (distances == min_distance) | np.isnan(min_distance)
    return pa.ListArray.from_arrays(
        np.r_[0, is_nearest.sum(1).cumsum()], row_ids[is_nearest]
    )
