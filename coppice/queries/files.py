"""Queries on the table of data files: loading, schema inference and checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.operators.csv_tables import infer_schemas
from coppice.operators.pins import compare_with_pins
from coppice.plans.files import load_csv_files, pin_files
from coppice.sources.data_folders import FileTable
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table
from coppice.sources.tables import Table
from coppice.tasks import FLOWER, FRAUD, Task


def load_transaction_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the transaction CSV files into one typed table, quarantining malformed rows."""
    return _load(spark, data_folder, FRAUD)


def load_flower_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the flower CSV files into one typed table, with columns named after request fields."""
    return _load(spark, data_folder, FLOWER)


def infer_file_schemas(spark: SparkSession, data_folder: str) -> DataFrame:
    """Infer the column types of each CSV file and flag the numeric columns."""
    return infer_schemas(_files(spark, data_folder).csv_lines())


def dataset_manifest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the path, MD5 checksum and size of every data file."""
    return _files(spark, data_folder).manifest()


def verify_pinned_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each file with its latest pin and report it as unchanged, changed, missing or new."""
    pins = read_table(spark, data_folder, "file_pins")
    statuses = compare_with_pins(_files(spark, data_folder).manifest(), pins)
    return statuses.select("path", "pin.pin_id", "size", "status")


def pin_data_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pin the checksums of new and changed files, and return the added pins."""
    pins_table = Table(spark, work_folder(spark, "file_pins"))
    pins_table.replace(read_table(spark, data_folder, "file_pins"))
    new_pins = pin_files(_files(spark, data_folder), pins_table)
    return new_pins.select(
        "path", "md5", "size", lit("md5").alias("hash"), "replaces_pin_id"
    )


def _files(spark: SparkSession, data_folder: str) -> FileTable:
    return FileTable(read_table(spark, data_folder, "data_files"))


def _load(spark: SparkSession, data_folder: str, task: Task) -> DataFrame:
    output_path = work_folder(spark, f"{task.name}_files")
    return load_csv_files(
        _files(spark, data_folder), task, output_path, task.csv_prefix
    ).drop("line_no")
