"""Jobs that load a data folder's CSV files and pin its file checksums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from coppice.operators import csv_tables
from coppice.operators.ordering import with_next_ids
from coppice.operators.pins import compare_with_pins
from coppice.sources.data_folders import DataFolder
from coppice.sources.frames import cached, utc_now_literal
from coppice.sources.tables import Table
from coppice.tasks import Task


def load_csv_files(
    folder: DataFolder, task: Task, output_dir: str, prefix: str = ""
) -> DataFrame:
    """Load the CSV files under a prefix into the typed table `<output_dir>/rows` and return it.

    Rejected files and lines are written to `<output_dir>/quarantine` with a reason. A rerun
    overwrites both tables.
    """
    with cached(
        csv_tables.validate_lines(folder.csv_lines(prefix), task.csv_columns)
    ) as validated_df:
        spark = validated_df.sparkSession
        Table(spark, f"{output_dir}/quarantine").replace(
            csv_tables.rejects(validated_df)
        )
        return (
            Table(spark, f"{output_dir}/rows")
            .replace(csv_tables.accepted_rows(validated_df))
            .read()
        )


def pin_files(folder: DataFolder, pins_table: Table) -> DataFrame:
    """Pin the checksum of every new or changed file and return the added pins.

    Older pins are retained as history. The operation is idempotent.
    """
    existing_pins_df = pins_table.read()
    unpinned_df = compare_with_pins(folder.manifest(), existing_pins_df).filter(
        "status IN ('new', 'changed')"
    )
    new_pins_df = with_next_ids(
        unpinned_df, "pin_id", ["path"], existing_pins_df
    ).select(
        "pin_id",
        "path",
        "md5",
        "size",
        # Guard against clock skew: a pin must never predate the one it replaces.
        greatest(utc_now_literal(), "pin.pinned_at").alias("pinned_at"),
        col("pin.pin_id").alias("replaces_pin_id"),
    )
    pins_table.append(new_pins_df.drop("replaces_pin_id"))
    return new_pins_df
