"""Small relational helpers that preserve parallelism when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from coppice.sources.frames import repartition_if_small


def deduplicate(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key with the given columns, assuming rows that share a key are identical.

    Since duplicates match in every column, `distinct` can use a hash aggregate that merges them
    before the shuffle; `dropDuplicates` would need a sort to retain non-key string columns.
    """
    return repartition_if_small(df.select(key, *columns).distinct(), key)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a derived lookup table with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of `df`. Splitting requires both sides to read directly from a shuffle. A
    table just aggregated on the join keys does not, so the rebalance hint adds that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    Spark plans this as a `WindowGroupLimit`: each input partition applies the limit locally, so
    even a very large group shuffles only `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(expr)))
