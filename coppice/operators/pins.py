"""Compare a data folder's manifest with the pinned checksums of its files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct, when


def get_latest_pins(pins: DataFrame) -> DataFrame:
    """Return the latest `pin` per `path` as a struct of `pinned_at`, `pin_id`, `md5` and `size`."""
    latest_pin = F.max(struct("pinned_at", "pin_id", "md5", "size"))
    return pins.groupBy("path").agg(latest_pin.alias("pin"))


def compare_with_pins(manifest: DataFrame, pins: DataFrame) -> DataFrame:
    """Return each path with its file's `md5` and `size`, its latest `pin`, and a `status`.

    The status is `ok`, `changed`, `missing` (no file) or `new` (no pin). Only checksums are
    shuffled, never file contents.
    """
    checksum_matches = col("md5") == lower("pin.md5")
    size_matches = col("pin.size").isNull() | (col("size") == col("pin.size"))
    status = (
        when(col("pin").isNull(), "new")
        .when(col("md5").isNull(), "missing")
        .when(checksum_matches & size_matches, "ok")
        .otherwise("changed")
    )
    return manifest.join(get_latest_pins(pins), "path", "full").withColumn(
        "status", status
    )
