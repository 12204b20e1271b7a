"""Moments and medians of the finite values of numeric columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    signum,
    stack,
    stddev_pop,
    struct,
    when,
)

from coppice.functions.numbers import finite_or_null
from coppice.functions.text import named
from coppice.sources.frames import create_local_dataframe

# The first histogram uses log-scale buckets; later passes split one bucket into equal-width ones.
BUCKETS_PER_OCTAVE = 256
BUCKETS_PER_BRACKET = 16_384
MEDIAN_RANK_ERROR = 0.001

# Outside these magnitudes, the squared terms in a variance overflow or underflow.
_SAFE_SQUARE_RANGE = (1e-140, 1e140)
_OCTAVES_BELOW_ONE = 1075


@dataclass(frozen=True)
class Profile:
    """Single-pass summary statistics of a column's finite values."""

    n_present: int
    n_missing: int
    lowest: float
    highest: float
    mean: float
    deviation: float

    def after_filling(self, fill_value: float) -> "Profile":
        """Return the profile after imputing missing values with `fill_value`, without a rescan."""
        n_rows = self.n_present + self.n_missing
        present_ratio = self.n_present / n_rows
        missing_ratio = self.n_missing / n_rows
        between_group_term = (
            math.sqrt(missing_ratio) * fill_value - math.sqrt(missing_ratio) * self.mean
        )
        return replace(
            self,
            n_present=n_rows,
            n_missing=0,
            mean=present_ratio * self.mean + missing_ratio * fill_value,
            deviation=math.sqrt(present_ratio)
            * math.hypot(self.deviation, between_group_term),
        )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Profile]:
    """Profile the columns in a shared aggregation, omitting those with no finite values."""
    if not columns:
        return {}
    stats = df.agg(*map(_profile_aggregates, columns)).first()
    profiles = {
        name: Profile(*row) for name, row in zip(columns, stats) if row.n_present
    }
    return {
        name: _recompute_scaled_moments(df, name, profile)
        for name, profile in profiles.items()
    }


def compute_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float]:
    """Return the median of each column with finite values; even counts average the middle two.

    Spark's `median` collects all distinct values in a single task, and its sketches are also merged
    in a single task, whereas histograms merge in parallel. Each pass narrows a median to one of
    thousands of buckets, until that bucket holds one distinct value or at most a `rank_error`
    fraction of all values. Millions of values take two passes and a trillion take four, so the
    input should be checkpointed.
    """
    medians, brackets = {}, dict.fromkeys(columns)
    while brackets:
        histograms = _histograms(df, brackets)
        current_brackets = brackets
        brackets = {}
        for column_index, (name, bracket) in enumerate(current_brackets.items()):
            buckets = histograms.filter(pc.field("place") == column_index)
            if not len(buckets):
                continue
            counts, lows, highs = (
                buckets[field].to_numpy() for field in ("n", "low", "high")
            )
            n_below, n_total = (
                (bracket.n_below, bracket.n_all) if bracket else (0, counts.sum())
            )
            cumulative_counts = n_below + np.cumsum(counts)
            lower, upper = np.searchsorted(
                cumulative_counts, [(n_total + 1) // 2, n_total // 2 + 1]
            )
            low = float(lows[lower])
            high = float(highs[lower])
            if lower != upper:
                medians[name] = high / 2 + float(lows[upper]) / 2
            elif low == high or counts[lower] <= rank_error * n_total:
                medians[name] = low
            else:
                brackets[name] = _MedianBracket(
                    low, high, cumulative_counts[lower] - counts[lower], n_total
                )
    return {name: medians[name] for name in columns if name in medians}


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: exact counts and a median within `MEDIAN_RANK_ERROR` in rank."""
    count_exprs = [count(finite_or_null(named(name))) for name in columns]
    n_rows, *present_counts = df.agg(count("*"), *count_exprs).first()
    medians = compute_medians(df, columns, MEDIAN_RANK_ERROR)
    records = [
        {
            "field": name,
            "n_present": n,
            "n_missing": n_rows - n,
            "median": medians.get(name),
        }
        for name, n in zip(columns, present_counts)
    ]
    schema = "field string, n_present bigint, n_missing bigint, median double"
    return create_local_dataframe(df.sparkSession, records, schema)


class _MedianBracket(NamedTuple):
    """An interval containing a median, with the count of values below it and the total count."""

    low: float
    high: float
    n_below: int
    n_all: int


def _histograms(
    df: DataFrame, brackets: Mapping[str, _MedianBracket | None]
) -> pa.Table:
    """Return the count, minimum and maximum per column index (`place`) and bucket, in value order."""
    stack_args = []
    for name, bracket in brackets.items():
        value = finite_or_null(named(name))
        if bracket:
            value = when(value.between(bracket.low, bracket.high), value)
            bucket = (
                (value - bracket.low)
                / (bracket.high - bracket.low)
                * BUCKETS_PER_BRACKET
            )
        else:
            octave = log2(F.abs(value)) + _OCTAVES_BELOW_ONE
            bucket = signum(value) * octave * BUCKETS_PER_OCTAVE
        stack_args += [lit(len(stack_args) // 3), floor(bucket), value]
    unpivoted_df = df.select(
        stack(lit(len(brackets)), *stack_args).alias("place", "bucket", "value")
    )
    buckets = unpivoted_df.filter(col("value").isNotNull()).groupBy("place", "bucket")
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return buckets.agg(count("*").alias("n"), *bounds).toArrow().sort_by("low")


def _profile_aggregates(name: str) -> Column:
    value = finite_or_null(named(name))
    return struct(
        count(value).alias("n_present"),
        count_if(value.isNull()),
        F.min(value),
        F.max(value),
        avg(value),
        stddev_pop(value),
    )


def _recompute_scaled_moments(df: DataFrame, name: str, profile: Profile) -> Profile:
    """Recompute the moments with max-abs scaling if the variance could overflow or underflow."""
    scale = max(abs(profile.lowest), abs(profile.highest))
    if scale == 0 or _SAFE_SQUARE_RANGE[0] < scale < _SAFE_SQUARE_RANGE[1]:
        return profile
    scaled_value = finite_or_null(named(name)) / scale
    mean, stddev = df.agg(avg(scaled_value), stddev_pop(scaled_value)).first()
    return replace(profile, mean=mean * scale, deviation=stddev * scale)
