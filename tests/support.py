"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql.types import StructType

from coppice.sources.frames import create_local_dataframe
from coppice.sources.tables import Table

# Force large-table query plans on small inputs: no partition coalescing or automatic broadcast joins.
LARGE_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Two synthetic transactions: one with every fraud indicator, one with none.
HIGH_RISK_TRANSACTION = {
    "amount": 740,
    "hour": 2,
    "transaction_count_1h": 9,
    "distance_from_home_km": 615.5,
    "merchant_category": "online",
    "country": "foreign",
}
LOW_RISK_TRANSACTION = {
    "amount": 18.4,
    "hour": 11,
    "merchant_category": "never seen",
    "country": "domestic",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(table_name):
    """Raise `SimulatedCrash` before any append or upsert to the named table."""

    def inject_crash(write):
        def crash_or_write(table, *args):
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedCrash
            return write(table, *args)

        return crash_or_write

    with patch.multiple(
        Table, append=inject_crash(Table.append), upsert=inject_crash(Table.upsert)
    ):
        yield


def timestamp_at(minutes):
    """Return the timestamp the given number of minutes after 2025-01-01 00:00."""
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, filling omitted trailing fields with nulls."""
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql, data_folder):
    """Run a DuckDB query over the tables in a data folder and return its column names and rows."""
    # Disable spilling so that a runaway query fails instead of filling the disk.
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, sql, data_folder, tolerance=1e-9):
    expected_columns, expected_rows = run_sql(sql, data_folder)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows, tolerance)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within the tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)
