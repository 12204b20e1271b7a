"""Streaming ingestion of CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coppice.operators import csv_tables
from coppice.sources import schemas
from coppice.sources.data_folders import FileTable, RealFolder, is_csv
from coppice.sources.folders import checkpoint
from coppice.sources.frames import is_parquet
from coppice.sources.tables import Table
from coppice.streaming.runner import (
    BATCHES_PER_COMPACTION,
    parquet_stream,
    start,
    tick_stream,
)
from coppice.tasks import Task

_LEDGER_SCHEMA = (
    "path string, loadable boolean, n_lines bigint, n_loaded bigint, n_positive bigint"
)


def ledger_table(spark: SparkSession, output: str) -> Table:
    """Return the ingestion ledger, with one row of load statistics per file."""
    return Table(spark, f"{output}/ledger", _LEDGER_SCHEMA)


def start_file_loading(
    spark: SparkSession,
    source: str,
    task: Task,
    output: str,
    prefix: str = "",
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file exactly once, from a directory or a `*.parquet` file table.

    Valid lines are appended to `<output>/rows` and rejected lines to `<output>/quarantine`. The
    ledger is written last, so every file it lists is already committed to those tables.
    """
    if is_parquet(source):
        stream_df, get_new_files = (
            parquet_stream(spark, source, schemas.DATA_FILES),
            FileTable,
        )
        stream_df = stream_df.filter(is_csv(prefix)).select("path", "content")
    else:
        stream_df, get_new_files = (
            tick_stream(spark),
            _NewFileTracker(RealFolder(spark, source), output, prefix).arrived,
        )

    def validate_batch(batch_df: DataFrame) -> DataFrame | None:
        files = get_new_files(batch_df)
        return files and csv_tables.validate_lines(
            files.csv_lines(prefix), task.csv_columns
        )

    outputs = [
        (Table(spark, f"{output}/rows"), csv_tables.accepted_rows),
        (Table(spark, f"{output}/quarantine"), csv_tables.rejects),
        (
            ledger_table(spark, output),
            lambda lines_df: csv_tables.summarize_ingestion(lines_df, task.label),
        ),
    ]
    return start(
        stream_df, outputs, f"{output}/progress", interval, prepare=validate_batch
    )


class _NewFileTracker:
    """Discovers new files in a directory, including those Spark's file stream source would skip.

    Each batch records its files in `<output>/arrivals` before loading, so replays see the same set.
    """

    def __init__(self, folder: RealFolder, output: str, prefix: str) -> None:
        self._folder, self._prefix = folder, prefix
        self._arrivals = Table(
            folder.spark, f"{output}/arrivals", "path string, size bigint"
        )

    def arrived(self, tick_df: DataFrame) -> RealFolder | None:
        folder = self._folder
        token = f"batch-{tick_df.first().value}"
        if not self._arrivals.has(token):
            csv_files_df = folder.files().filter(is_csv(self._prefix))
            new_files_df = checkpoint(
                csv_files_df.join(self._arrivals.read(), "path", "left_anti")
            )
            if new_files_df.isEmpty():
                return None
            self._arrivals.append(new_files_df, token).merge_appends(
                BATCHES_PER_COMPACTION
            )
        return RealFolder(folder.spark, folder.root, self._arrivals.written_with(token))
