"""Look up a run's parameters and metrics, which are stored as arrays of (key, value) entries."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, get, lit, reverse

from coppice.functions.numbers import finite_or_null

MISSING_PARAM_VALUE = "None"


def get_first_value(entries: Column, key: Column | str) -> Column:
    """Return the value of the first entry with exactly this key, or null if there is none."""
    position = array_position(entries["key"], key).cast("int")
    return get(entries, position - 1)["value"]


def get_last_value(entries: Column, key: Column | str) -> Column:
    """Return the value of the last entry with exactly this key, or null if there is none."""
    return get_first_value(reverse(entries), key)


def param(key: str) -> Column:
    """Return a run parameter. Parameters are write-once, so the first entry is used."""
    return get_first_value(col("params"), key)


def get_param(key: str) -> Column:
    """Return a run parameter, defaulting to the string `None` if it is missing or null."""
    return coalesce(param(key), lit(MISSING_PARAM_VALUE))


def get_metric(key: str) -> Column:
    """Return the last logged value of a run metric, or null if it is missing or not finite."""
    return finite_or_null(get_last_value(col("metrics"), key))
