"""Temporary bucketed tables for data that is repeatedly grouped by the same key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.folders import temporary_folder
from coppice.sources.frames import create_local_dataframe

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BucketedTable(NamedTuple):
    """A Parquet table bucketed by `key`, so grouping by that key needs no shuffle."""

    spark: SparkSession
    name: str
    key: str
    n_buckets: int

    def rows(self) -> DataFrame:
        """Return the rows appended so far."""
        return self.spark.table(self.name)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that an append writes one file per bucket."""
        return df.repartition(self.n_buckets, self.key)

    def append(self, df: DataFrame) -> None:
        """Append `df` with shuffle file cleanup enabled, filling missing columns with null."""
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            df.to(self.rows().schema).write.insertInto(self.name)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def bucketed_table(
    spark: SparkSession, fields: str, key: str
) -> Iterator[BucketedTable]:
    """Yield an empty table in shared storage, one bucket per shuffle partition; drop it on exit."""
    name = f"coppice_{uuid.uuid4().hex}"
    n_buckets = spark.conf.get("spark.sql.shuffle.partitions")
    with temporary_folder(spark, "buckets") as path:
        writer = create_local_dataframe(spark, [], fields).write.bucketBy(
            int(n_buckets), key
        )
        writer.saveAsTable(name, "parquet", path=path)
        try:
            yield BucketedTable(spark, name, key, int(n_buckets))
        finally:
            spark.sql(f"DROP TABLE {name}")
