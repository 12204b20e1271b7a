"""Skew-resistant running totals, row numbers and lag/lead over ordered groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned by group keys *and*
sort order, so a large group spans consecutive partitions, each with its own window. Values carried
across partition boundaries are computed from per-partition summaries and broadcast back. Only the
first and last group of a partition can extend into another, so the broadcast has at most two rows
per shuffle partition, regardless of data size.

`order` must uniquely identify each row within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from coppice.sources.folders import checkpoint

Order = Sequence[Column | str]

_RANGE_PARTITION_COL = "_slice"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total `<name>` and a group total `<name>_total` for each amount."""
    partitioned_df, n_partitions = _assign_range_partitions(df, keys, order)
    local_window = Window.partitionBy(_RANGE_PARTITION_COL, *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, amount in amounts.items():
        sums[name] = F.sum(amount).over(running_window)
        sums[f"{name}_total"] = F.sum(amount).over(full_window)
    if n_partitions == 1:
        return partitioned_df.withColumns(sums).drop(_RANGE_PARTITION_COL)

    group_window = Window.partitionBy(*keys)
    carry_exprs = {}
    for name in amounts:
        carry_exprs[name] = F.sum(name).over(
            group_window.orderBy(_RANGE_PARTITION_COL)
        ) - col(name)
        carry_exprs[f"{name}_total"] = F.sum(name).over(group_window) - col(name)
    summary_df = partitioned_df.groupBy(_RANGE_PARTITION_COL, *keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    return (
        _with_carry(
            _repartition_by_range_id(partitioned_df, n_partitions).withColumns(sums),
            summary_df,
            keys,
            carry_exprs,
        )
        .withColumns(
            {name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in sums}
        )
        .drop(_RANGE_PARTITION_COL, "_carry")
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based bigint row number `<name>` and the group's row count `<name>_total`."""
    return with_running_totals(df, keys, order, {name: lit(1)})


def with_next_ids(
    df: DataFrame, id_col: str, order: Order, existing_df: DataFrame
) -> DataFrame:
    """Add sequential IDs in `id_col`, starting after its maximum value in `existing_df`."""
    max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    numbered_df = with_row_numbers(df, [], order, id_col).drop(f"{id_col}_total")
    return numbered_df.withColumn(id_col, col(id_col) + max_id)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `next` structs of the adjacent rows' `order` and `value_cols`, or null."""
    partitioned_df, n_partitions = _assign_range_partitions(df, keys, order)
    row = struct(*order, *value_cols)
    local_window = Window.partitionBy(_RANGE_PARTITION_COL, *keys).orderBy(*order)
    lag_lead_exprs = {
        "previous": lag(row).over(local_window),
        "next": lead(row).over(local_window),
    }
    if n_partitions == 1:
        return partitioned_df.withColumns(lag_lead_exprs).drop(_RANGE_PARTITION_COL)

    group_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COL)
    carry_exprs = {
        "previous": lag("last").over(group_window),
        "next": lead("first").over(group_window),
    }
    boundary_df = partitioned_df.groupBy(_RANGE_PARTITION_COL, *keys).agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    return (
        _with_carry(
            _repartition_by_range_id(partitioned_df, n_partitions).withColumns(
                lag_lead_exprs
            ),
            boundary_df,
            keys,
            carry_exprs,
        )
        .withColumns(
            {name: coalesce(name, f"_carry.{name}") for name in lag_lead_exprs}
        )
        .drop(_RANGE_PARTITION_COL, "_carry")
    )


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, int]:
    """Return the rows with their range partition ID, and the partition count (1 for small inputs).

    Range bounds are sampled, so the checkpoint ensures both downstream readers see the same ones.
    """
    range_df = df.repartitionByRange(*keys, *order)
    partitioned_df = checkpoint(
        range_df.withColumn(_RANGE_PARTITION_COL, spark_partition_id())
    )
    return partitioned_df, max(
        (
            last_id + 1
            for (last_id,) in partitioned_df.select(_RANGE_PARTITION_COL).tail(1)
        ),
        default=1,
    )


def _repartition_by_range_id(partitioned_df: DataFrame, n_partitions: int) -> DataFrame:
    """Expose the range partitioning to the planner. Each task fetches a single shuffle block."""
    return partitioned_df.repartitionById(n_partitions, _RANGE_PARTITION_COL)


def _with_carry(
    partitioned_df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a `_carry` struct, computed over `summary_df`, to groups spanning multiple partitions."""
    join_key = struct(_RANGE_PARTITION_COL, *keys)
    carry_df = summary_df.select(
        join_key.alias("_piece"),
        struct(*[expr.alias(name) for name, expr in carry_exprs.items()]).alias(
            "_carry"
        ),
        count("*").over(Window.partitionBy(*keys)).alias("_n_slices"),
    ).filter(col("_n_slices") > 1)
    joined_df = partitioned_df.join(
        broadcast(carry_df), join_key == col("_piece"), "left"
    )
    return joined_df.drop("_piece", "_n_slices")
