"""Create DataFrames from Parquet tables and in-memory records."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.sources.folders import Location

SMALL_BYTES_PER_CORE = 4 * 1024 * 1024


def table_path(data_folder: str, name: str) -> str:
    return f"{data_folder}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether `path` refers to a Parquet file or directory, based on its extension."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, failing fast if it does not exist."""
    Location(spark, path).require()
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_folder`."""
    return read_parquet(spark, table_path(data_folder, name))


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few records. Missing keys become null; unknown keys are ignored.

    Converting via Arrow produces a local relation, whose size is known to the planner and which
    can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def cluster_cores(rows: DataFrame) -> int:
    """Return the cluster's core count, or `spark.default.parallelism` if it is set."""
    return rows.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores by its unique key, before costly per-row work.

    Spark sizes partitions by bytes, so a few megabytes go to a single task regardless of the cost
    per row. Input that the planner does not estimate to be small is returned unchanged.
    """
    return rows.repartition(cluster_cores(rows), key) if _is_small(rows) else rows


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`: one partition per core for small inputs, otherwise Spark decides."""
    if _is_small(rows):
        return rows.repartition(cluster_cores(rows), *keys)
    return rows.repartition(*keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it; unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal, ignoring the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now_literal() -> Column:
    """Return the current UTC time as a literal that stays fixed if the plan is re-executed."""
    return timestamp_ntz_literal(utc_now())


def _is_small(rows: DataFrame) -> bool:
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes < cluster_cores(rows) * SMALL_BYTES_PER_CORE
