"""Validate and clean raw tables, and select the rows and columns used to train a task."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnan, lit, try_divide
from pyspark.sql.types import NumericType

from coppice.errors import InputError
from coppice.functions.numbers import finite_or_null, is_finite
from coppice.functions.text import named
from coppice.operators.relational import deduplicate
from coppice.sources.frames import repartition_if_small
from coppice.tasks import DerivedFeature, Task


def require_columns(
    df: DataFrame, columns: Sequence[str], numeric_cols: Sequence[str] = ()
) -> None:
    """Raise `InputError` listing any missing columns or non-numeric `numeric_cols`."""
    column_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [
        name
        for name in dict.fromkeys((*columns, *numeric_cols))
        if name not in column_types
    ]
    if missing_cols:
        raise InputError(f"the input lacks these columns: {', '.join(missing_cols)}")
    non_numeric_cols = [
        name for name in numeric_cols if not isinstance(column_types[name], NumericType)
    ]
    if non_numeric_cols:
        raise InputError(
            f"these columns must be numeric: {', '.join(non_numeric_cols)}"
        )


def add_derived_columns(
    df: DataFrame, derivations: Sequence[DerivedFeature]
) -> DataFrame:
    """Add the features derived from raw numeric columns."""
    if not derivations:
        return df
    require_columns(df, (), [derivation.source for derivation in derivations])
    return df.withColumns(
        {derivation.name: expr(derivation.sql) for derivation in derivations}
    )


def has_label(task: Task) -> Column:
    """Return whether the label is one of the task's classes; never null."""
    label = col(task.label)
    return label.isNotNull() & label.isin(*range(task.n_classes))


def has_all_features(task: Task) -> Column:
    """Return whether all features are non-null and all numeric features are finite; never null."""
    not_null_checks = [named(name).isNotNull() for name in task.features]
    return reduce(
        and_, not_null_checks + [is_finite(named(name)) for name in task.numeric]
    )


def select_feature_rows(df: DataFrame, task: Task, *extra_cols: str) -> DataFrame:
    """Select the key, raw features and `extra_cols` of all scorable rows, without duplicates."""
    require_columns(df, (task.key, *task.features, *extra_cols), task.numeric)
    if not task.imputes:
        df = df.filter(has_all_features(task))
    if task.has_copies:
        return deduplicate(df, task.key, *task.features, *extra_cols)
    return repartition_if_small(
        df.select(task.key, *task.features, *extra_cols), task.key
    )


def select_labelled_rows(df: DataFrame, task: Task) -> DataFrame:
    """Select the key, raw features and label of rows usable for training, without duplicates."""
    require_columns(df, (task.key, *task.features), (*task.numeric, task.label))
    return select_feature_rows(df.filter(has_label(task)), task, task.label)


def select_labelled_keys(df: DataFrame, task: Task) -> DataFrame:
    """Select the deduplicated key and label of labelled rows, regardless of their features."""
    require_columns(df, [task.key], [task.label])
    return deduplicate(df.filter(has_label(task)), task.key, task.label)


def select_features_and_label(df: DataFrame, task: Task) -> DataFrame:
    """Select labelled rows as key, numerics (finite doubles or null), categoricals and `label`."""
    return select_labelled_rows(df, task).select(
        task.key,
        *[finite_or_null(col(name)).alias(name) for name in task.numeric],
        *task.categorical,
        col(task.label).alias("label"),
    )


def select_numeric_columns(df: DataFrame) -> DataFrame:
    """Select the numeric columns, preserving their order; booleans are not numeric."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    return df.drop(*non_numeric_cols)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing any null or NaN, using a filter that can be pushed down to the scan."""
    conditions = [lit(True)]
    for name, type_name in df.dtypes:
        column = named(name)
        conditions.append(column.isNotNull())
        if type_name in ("float", "double"):
            conditions.append(~isnan(column))
    return df.filter(reduce(and_, conditions))


def summarize(df: DataFrame, task: Task) -> DataFrame:
    """Return a one-row summary of the size, positive rate and completeness of a task's table.

    Each row is projected to three flags first, so deduplication shuffles little more than the key.
    """
    require_columns(df, (task.key, *task.features), (*task.numeric, task.label))
    flags_df = df.select(
        task.key,
        has_label(task).alias("is_labelled"),
        (col(task.label) == 1).alias("is_positive"),
        has_all_features(task).alias("is_complete"),
    )
    n_labelled = count_if("is_labelled")
    n_positive = count_if("is_positive")
    return (flags_df.distinct() if task.has_copies else flags_df).agg(
        count("*").alias("n_rows"),
        lit(len(task.features)).alias("n_features"),
        n_labelled.alias("n_labelled"),
        n_positive.alias("n_positive"),
        try_divide(n_positive, n_labelled).alias("positive_share"),
        count_if(~col("is_complete")).alias("n_incomplete"),
    )
