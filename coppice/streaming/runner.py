"""Shared streaming utilities: sources, deduplication and query startup."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from coppice.sources.folders import Location
from coppice.sources.frames import cached
from coppice.sources.tables import Table

# Approximate micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3

# Each micro-batch adds a revision to its output tables, so compact them periodically.
BATCHES_PER_COMPACTION = 100

# With no watermark, state is never evicted, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Output = tuple[Table, Callable[[DataFrame], DataFrame]]


def parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Location(spark, path).require().is_file():
        # The file source needs a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _file_stream_reader(spark, schema).parquet(path)


def tick_stream(spark: SparkSession) -> DataFrame:
    """Emit one row per micro-batch with an incrementing `value`, for jobs that poll for input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. Only keys are stored in state.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    shuffled to one task. Each Arrow batch is deduplicated first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_idx = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_idx)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    stream: DataFrame,
    outputs: Sequence[Output],
    checkpoint_dir: str,
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame | None] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to several tables, each with its own transform.

    Keyed tables are upserted and others are appended to. Writes use the batch ID as an idempotency
    token, so a batch replayed after a restart skips the tables that already committed it.
    Without an `interval`, such as `"1 minute"`, the query processes the available data and stops.
    `prepare` runs before the per-table transforms and can return None to skip a batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch-{batch_id}"
        pending = [
            (table, transform) for table, transform in outputs if not table.has(token)
        ]
        if not pending:
            # The output is committed, but the state updates may not be, so still run the batch.
            batch_df.write.format("noop").mode("append").save()
            return
        if (prepared_df := prepare(batch_df)) is None:
            return
        cache_context = cached if len(pending) > 1 else nullcontext
        with cache_context(prepared_df) as df:
            for table, transform in pending:
                (table.upsert if table.key else table.append)(transform(df), token)
                if not table.key:
                    table.merge_appends(BATCHES_PER_COMPACTION)
                elif (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    table.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _default_state_settings(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def _file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, Spark skips files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d")


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
