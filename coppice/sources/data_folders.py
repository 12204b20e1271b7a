"""Folders of data files, backed by either a file system or a table with one row per file.

Both implement the same interface, so every file-based job accepts either:

* `manifest()`: `path`, `md5` and `size` of every file.
* `csv_lines(prefix)`: `path`, `header`, `line_no` and `line` for the non-empty lines of the CSV
  files. Every file has exactly one row with `line_no` 0, which represents the file itself; its
  `header`, the array of column names, is null if the file is empty. Data lines are numbered from 1.
* `only(paths_df)`: the same folder, filtered to the files whose `path` appears in `paths_df`.
"""

import posixpath
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
)

from coppice.functions.csv_fields import split_fields
from coppice.sources.file_access import ENTRIES_SCHEMA, RootFolder
from coppice.sources.folders import Location, checkpoint
from coppice.sources.frames import (
    cluster_cores,
    repartition_by_keys,
    create_local_dataframe,
    is_parquet,
    read_parquet,
)

# Maximum chunk of a file that a task parses at once: lines for `FileTable`, bytes for `RealFolder`.
LINES_PER_RUN = 10_000
BLOCK_BYTES = 16 * 1024 * 1024
BLOCKS_PER_TASK = 8

_BYTE_ORDER_MARK = "\ufeff"


class DataFolder(Protocol):
    def manifest(self) -> DataFrame: ...

    def csv_lines(self, prefix: str = "") -> DataFrame: ...

    def only(self, paths_df: DataFrame) -> "DataFolder": ...


def open_data_folder(spark: SparkSession, path: str) -> DataFolder:
    """Open `path` as a `FileTable` if it ends in `.parquet`, otherwise as a `RealFolder`."""
    if is_parquet(path):
        return FileTable(read_parquet(spark, path))
    return RealFolder(spark, path)


def is_csv(prefix: str = "") -> Column:
    """Return a predicate matching rows whose `path` is a CSV file under `prefix`."""
    return col("path").startswith(prefix) & col("path").endswith(".csv")


class FileTable:
    """Files stored as rows of `path` and `content`. A file's bytes are its `content` in UTF-8."""

    def __init__(self, files: DataFrame) -> None:
        self.files = files

    def manifest(self) -> DataFrame:
        return self.files.select(
            "path",
            F.md5("content").alias("md5"),
            octet_length("content").cast("bigint").alias("size"),
        )

    def csv_lines(self, prefix: str = "") -> DataFrame:
        """Return CSV lines, chunking the files in one scan and repartitioning for parsing."""
        content = col("content")
        text = substr(content, content.startswith(_BYTE_ORDER_MARK).cast("int") + 1)
        lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
        split_df = self.files.filter(is_csv(prefix)).select(
            "path", lines.alias("lines")
        )
        last_line = greatest(F.size("lines") - 1, lit(0))

        def build_chunk(start: Column) -> Column:
            chunk_lines = F.slice("lines", start + 1, LINES_PER_RUN)
            return struct(start.alias("start"), chunk_lines.alias("lines"))

        chunks = transform(sequence(lit(0), last_line, lit(LINES_PER_RUN)), build_chunk)
        with_header_df = split_df.withColumn("header", split_fields(get("lines", 0)))
        chunks_df = repartition_by_keys(
            with_header_df.select("path", "header", inline(chunks)), "path", "start"
        )
        lines_df = chunks_df.select("*", posexplode_outer("lines").alias("at", "line"))
        line_no = col("start") + coalesce("at", lit(0))
        return lines_df.select(
            "path", "header", line_no.cast("bigint").alias("line_no"), "line"
        )

    def only(self, paths_df: DataFrame) -> "FileTable":
        return FileTable(self.files.join(paths_df, "path", "left_semi"))


class RealFolder:
    """A single file or a directory tree on a file system; paths are relative to the directory.

    Every file is included, regardless of name or size. Executors list the files and read CSV
    blocks in parallel; a checksum has to read its file sequentially. Pass `listed`, with the
    `path` and `size` of each file to use, to skip the listing.
    """

    def __init__(
        self, spark: SparkSession, root: str, listed: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._listed = listed
        location = Location(spark, root).require()
        base_path = location.full_path()
        if location.is_file():
            base_path, name = posixpath.split(base_path)
            if listed is None:
                file_record = {"path": name, "size": location.size()}
                self._listed = create_local_dataframe(
                    spark, [file_record], "path string, size bigint"
                )
        self._base = RootFolder(base_path)

    def files(self) -> DataFrame:
        """Return the `path` and `size` of every file, listing directories breadth-first."""
        if self._listed is not None:
            return self._listed
        entries_df = folders_df = create_local_dataframe(
            self.spark, [{"path": "", "is_folder": True}], ENTRIES_SCHEMA
        )
        while n_folders := folders_df.count():
            partitioned_df = folders_df.repartition(
                min(n_folders, cluster_cores(folders_df)), "path"
            )
            children_df = checkpoint(
                partitioned_df.mapInArrow(self._base.entries, ENTRIES_SCHEMA)
            )
            entries_df = entries_df.union(children_df)
            folders_df = children_df.filter("is_folder")
        return entries_df.filter("NOT is_folder").select("path", "size")

    def manifest(self) -> DataFrame:
        md5 = arrow_udf(self._base.checksums, "string")("path")
        return _repartition_by_bytes(self.files(), col("size")).select(
            "path", md5.alias("md5"), "size"
        )

    def csv_lines(self, prefix: str = "") -> DataFrame:
        """Read CSV lines in two passes: count the lines per block, then read and number them."""
        root_folder = self._base

        def count_lines(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, lines in root_folder.lines(blocks):
                first_line = lines[:1] if len(lines) else pa.nulls(1, lines.type)
                yield block.append_column("n_lines", [len(lines)]).append_column(
                    "first", first_line
                )

        def read_lines(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, lines in root_folder.lines(blocks):
                yield block.append_column(
                    "lines", pa.ListArray.from_arrays([0, len(lines)], lines)
                )

        size, start = col("size"), col("start")
        offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(BLOCK_BYTES))
        blocks_df = (
            self.files().filter(is_csv(prefix)).withColumn("start", explode(offsets))
        )
        blocks_df = blocks_df.select(
            "path", "start", least(start + BLOCK_BYTES, size).alias("end")
        )
        block_size = col("end") - start
        line_counts_df = _repartition_by_bytes(blocks_df, block_size).mapInArrow(
            count_lines, f"{blocks_df.schema.toDDL()}, n_lines bigint, first string"
        )
        running_window = Window.partitionBy("path").orderBy("start")
        file_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        line_offsets_df = line_counts_df.withColumns(
            {
                "lines_before": F.sum("n_lines").over(running_window) - col("n_lines"),
                "first": first("first", ignorenulls=True).over(file_window),
            }
        )
        # Keep the first block of an empty file so that it still produces its `line_no` 0 row.
        blocks_to_read_df = checkpoint(
            line_offsets_df.filter("n_lines > 0 OR first IS NULL AND start = 0")
        )
        lines_df = (
            _repartition_by_bytes(blocks_to_read_df, block_size)
            .mapInArrow(
                read_lines, f"{blocks_to_read_df.schema.toDDL()}, lines array<string>"
            )
            .withColumn("header", split_fields(col("first")))
            .select("*", posexplode_outer("lines").alias("at", "line"))
        )
        line_no = col("lines_before") + coalesce("at", lit(0))
        return lines_df.select("path", "header", line_no.alias("line_no"), "line")

    def only(self, paths_df: DataFrame) -> "RealFolder":
        return RealFolder(
            self.spark, self.root, self.files().join(paths_df, "path", "left_semi")
        )


def _repartition_by_bytes(df: DataFrame, size: Column) -> DataFrame:
    """Repartition file or block metadata based on the bytes it refers to, not its own size."""
    n_bytes = df.agg(F.sum(size)).first()[0] or 0
    n_partitions = max(cluster_cores(df), n_bytes // (BLOCKS_PER_TASK * BLOCK_BYTES))
    return df.repartition(n_partitions, *df.columns)
