"""Imputation, scaling and one-hot encoding, fitted on training data and applied to any DataFrame.

The fitted state has one entry per feature vector slot. It is embedded in query plans as literals,
so applying it is a projection with no join, in both batch and streaming queries.

Spark ML's built-in stages give different results: its imputer uses an approximate median that
never averages the two middle values, and its scaler divides by the sample standard deviation.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    concat,
    lit,
    posexplode,
)

from coppice.errors import InputError
from coppice.functions.numbers import finite_or_null
from coppice.functions.text import named, string_array_literal
from coppice.operators.cleaning import require_columns
from coppice.operators.statistics import Profile, compute_medians, profile_columns
from coppice.session import run_in_parallel
from coppice.sources.frames import create_local_dataframe

MISSING_CATEGORY = "missing"

# The state has one entry per slot, so it is about the size of one output row and is always cheaper
# to inline than to join. At this limit each row takes 8 MB and the column is really an identifier.
MAX_CATEGORIES = 1_000_000

# Above this many categories, the same values are passed to Spark ML as sparse vectors.
MAX_DENSE_CATEGORIES = 256

FEATURE_SLOTS_SCHEMA = """
    feature_index int, field string, category string, fill double, mean double, scale double
"""


class FeatureSlot(NamedTuple):
    """One slot in the feature vector: a scaled numeric value or a one-hot category indicator."""

    field: str
    category: str | None = None
    fill: float | None = None
    mean: float | None = None
    scale: float | None = None


def impute_numeric(name: str, fill: float | None) -> Column:
    """Cast a numeric column to double, replacing null, NaN and infinities with `fill`."""
    return coalesce(finite_or_null(named(name)), lit(fill).cast("double"))


def filled_category(name: str) -> Column:
    """Cast a categorical column to string, replacing null with `MISSING_CATEGORY`."""
    return coalesce(named(name).cast("string"), lit(MISSING_CATEGORY))


def impute_medians(
    rows: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute missing values with exact training medians; a column with no median becomes null."""
    require_columns(rows, (), columns)
    imputed = {
        name: impute_numeric(name, fill)
        for name, fill in compute_medians(train_df, columns).items()
    }
    return rows.withColumns(
        {name: imputed.get(name, lit(None).cast("double")) for name in columns}
    )


def impute_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null categories with `missing`."""
    require_columns(rows, columns)
    return rows.withColumns({name: filled_category(name) for name in columns})


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state that describes each slot of the feature vector."""

    positions: tuple[FeatureSlot, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        impute: bool = True,
    ) -> "Preprocessor":
        """Fit on `train_df`, which is scanned several times and should ideally be checkpointed.

        Numeric features come first, skipping columns with no finite training value, followed by
        each categorical column's values in code point order.
        """
        require_columns(train_df, categorical, numeric)
        profiles, medians, category_slots = run_in_parallel(
            train_df.sparkSession,
            lambda: profile_columns(train_df, numeric),
            lambda: compute_medians(train_df, numeric if impute else ()),
            lambda: _fit_categories(train_df, categorical),
        )
        numeric_slots = [
            _build_numeric_slot(name, profile, medians.get(name))
            for name, profile in profiles.items()
        ]
        return cls((*numeric_slots, *category_slots))

    def without_summation_noise(self) -> "Preprocessor":
        """Round means and scales to about a billionth of the scale.

        Their last digits depend on the order in which partial sums are merged, which could push a
        value that lies exactly on a tree's threshold to either side of the split.
        """
        return Preprocessor(tuple(map(_round_slot_stats, self.positions)))

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> "Preprocessor":
        """Restore the fitted state from stored records, given in feature vector order."""
        return cls(
            tuple(
                FeatureSlot(*(record[name] for name in FeatureSlot._fields))
                for record in records
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted state as a DataFrame with one row per slot."""
        records = [
            {"feature_index": index, **slot._asdict()}
            for index, slot in enumerate(self.positions)
        ]
        return create_local_dataframe(spark, records, FEATURE_SLOTS_SCHEMA)

    @property
    def terms(self) -> list[str]:
        """The feature name of each slot, such as `amount` or `country=foreign`."""
        return [
            field if category is None else f"{field}={category}"
            for field, category, *_ in self.positions
        ]

    def vector(self, rows: DataFrame) -> Column:
        """Build the feature vector as an array of doubles; raise if `rows` is missing a column.

        A missing numeric value with no fill value becomes NaN, since Spark ML rejects nulls.
        """
        self._require_fields(rows)
        blocks = [
            _numbers(block) if field is None else _one_hot(block)
            for field, block in self._blocks()
        ]
        return concat(*blocks) if blocks else array().cast("array<double>")

    @property
    def is_sparse(self) -> bool:
        """Whether there are enough categories to warrant sparse vectors."""
        return (
            sum(slot.category is not None for slot in self.positions)
            > MAX_DENSE_CATEGORIES
        )

    def with_ml_vector(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the values of `vector` to a batch or streaming DataFrame as a Spark ML vector.

        If `is_sparse`, the time and memory per row do not grow with the number of categories.
        """
        if not self.is_sparse:
            return rows.withColumn(name, array_to_vector(self.vector(rows)))
        self._require_fields(rows)
        blocks = {
            f"{name}_{index}": block for index, (_, block) in enumerate(self._blocks())
        }
        for block_col, block in blocks.items():
            if block[0].category is None:
                rows = rows.withColumn(block_col, array_to_vector(_numbers(block)))
            else:
                rows = _with_sparse_one_hot(rows, block, block_col)
            rows = rows.withMetadata(block_col, {"ml_attr": {"num_attrs": len(block)}})
        assembler = VectorAssembler(
            inputCols=list(blocks), outputCol=name, handleInvalid="keep"
        )
        return assembler.transform(rows.drop(name)).drop(*blocks)

    def scaled(self, name: str) -> Column:
        """Standardize one numeric column; return null if it had no finite training value."""
        for slot in self.positions:
            if slot.field == name and slot.category is None:
                return _standardize(slot)
        return lit(None).cast("double")

    def n_unseen(self, categorical: Sequence[str]) -> Column:
        """Count how many of the given columns hold a category not seen during training."""
        seen_flags = [
            _category_index(block) > 0
            for field, block in self._blocks()
            if field in categorical
        ]
        return lit(len(categorical)) - sum(
            is_seen.cast("int") for is_seen in seen_flags
        )

    def _require_fields(self, rows: DataFrame) -> None:
        numeric = [slot.field for slot in self.positions if slot.category is None]
        require_columns(
            rows, list(dict.fromkeys(slot.field for slot in self.positions)), numeric
        )

    def _blocks(self) -> list[tuple[str | None, list[FeatureSlot]]]:
        """Group consecutive slots by categorical field, using None as the key for numeric slots."""
        groups = groupby(
            self.positions, lambda slot: None if slot.category is None else slot.field
        )
        return [(field, list(block)) for field, block in groups]


def _build_numeric_slot(name: str, profile: Profile, fill: float | None) -> FeatureSlot:
    if fill is not None:
        profile = profile.after_filling(fill)
    is_constant = profile.lowest == profile.highest
    mean, scale = (
        (profile.lowest, 1.0) if is_constant else (profile.mean, profile.deviation)
    )
    return FeatureSlot(name, None, fill, mean, scale or 1.0)


def _round_slot_stats(position: FeatureSlot) -> FeatureSlot:
    if position.category is not None:
        return position
    step = math.ulp(position.scale) * 2**22
    mean, scale = (
        value - math.remainder(value, step) for value in (position.mean, position.scale)
    )
    return position._replace(mean=mean, scale=scale)


def _fit_categories(train_df: DataFrame, columns: Sequence[str]) -> list[FeatureSlot]:
    if not columns:
        return []
    values_df = train_df.select(posexplode(array(*map(filled_category, columns))))
    distinct_values = values_df.distinct().limit(MAX_CATEGORIES + 1).collect()
    if len(distinct_values) > MAX_CATEGORIES:
        raise InputError(
            f"{', '.join(columns)} hold over {MAX_CATEGORIES:,} distinct values"
        )
    return [
        FeatureSlot(columns[index], category)
        for index, category in sorted(distinct_values)
    ]


def _standardize(position: FeatureSlot) -> Column:
    return (
        impute_numeric(position.field, position.fill) - position.mean
    ) / position.scale


def _numbers(block: Sequence[FeatureSlot]) -> Column:
    return array(*[coalesce(_standardize(slot), lit(math.nan)) for slot in block])


def _category_index(block: Sequence[FeatureSlot]) -> Column:
    """Return the 1-based index of a row's value in the field's categories, or 0 if unseen."""
    categories = string_array_literal([slot.category for slot in block])
    return array_position(categories, filled_category(block[0].field)).cast("int")


def _one_hot(block: Sequence[FeatureSlot]) -> Column:
    """One-hot encode a field. Unseen values map to an extra first slot, which is dropped."""
    padded = array_insert(
        array_repeat(lit(0.0), len(block)), _category_index(block) + 1, 1.0
    )
    return F.slice(padded, 2, len(block))


def _with_sparse_one_hot(
    rows: DataFrame, block: Sequence[FeatureSlot], name: str
) -> DataFrame:
    """Add a sparse one-hot vector. Unseen values map to an extra last slot, which is dropped.

    The category count is set in the column metadata, so `fit` does not scan the data.
    """
    text_col = f"{name}_text"
    index_col = f"{name}_index"
    indexer = StringIndexerModel.from_labels(
        [slot.category for slot in block], text_col, index_col, "keep"
    )
    indexed_df = indexer.transform(
        rows.withColumn(text_col, filled_category(block[0].field))
    )
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(block) + 1}}
    indexed_df = indexed_df.withMetadata(index_col, metadata)
    encoder = OneHotEncoder(inputCol=index_col, outputCol=name, dropLast=True).fit(
        indexed_df
    )
    return encoder.transform(indexed_df).drop(text_col, index_col)
