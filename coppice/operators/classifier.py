"""A fitted classifier bundled with its preprocessing, for scoring raw input columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, arrow_udf, col, get

from coppice.functions.text import string_array_literal
from coppice.operators.cleaning import add_derived_columns
from coppice.operators.leaf_masks import LeafMasks
from coppice.operators.packed_trees import PackedTrees
from coppice.operators.preprocessing import Preprocessor
from coppice.operators.relational import with_computed_once
from coppice.operators.trees import Trees, as_lists, as_matrix
from coppice.tasks import DerivedFeature

# Input and output column names for Spark ML models; unused output columns are disabled.
FEATURES = "_features"
PROBABILITY = "_probability"


@dataclass(frozen=True)
class Classifier:
    """A pipeline of derived columns, preprocessing and an array-based forest or Spark ML model.

    `fit_keys` holds the keys of the training rows if the model was fitted on a bounded sample.
    """

    preprocessor: Preprocessor
    model: Trees | Transformer
    derivations: tuple[DerivedFeature, ...] = ()
    class_names: tuple[str, ...] = ()
    fit_keys: DataFrame | None = None

    def score(
        self, df: DataFrame, threshold: float | None = None, suffix: str = ""
    ) -> DataFrame:
        """Add per-class `probability` and `prediction` columns to a batch or streaming DataFrame.

        `suffix` is appended to both column names, so that two models can score the same DataFrame.
        No label column is required.
        """
        output_col = f"probability{suffix}"
        scored_df = with_computed_once(
            self.with_probability(df, output_col), output_col, col(output_col)
        )
        return scored_df.withColumn(
            f"prediction{suffix}", predicted_class(col(output_col), threshold)
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the derived columns and an array of class probabilities named `output_col`."""
        df = add_derived_columns(df, self.derivations)
        if isinstance(self.model, Trees):
            return df.withColumn(
                output_col, self._forest_probability(self.preprocessor.vector(df))
            )
        scored_df = self.model.transform(self.preprocessor.with_ml_vector(df, FEATURES))
        return scored_df.withColumn(output_col, vector_to_array(PROBABILITY)).drop(
            FEATURES, PROBABILITY
        )

    @cached_property
    def _forest_probability(self) -> Callable[[Column], Column]:
        """Build the scoring UDF, broadcasting the forest (size-checked on fit or load) once."""
        scorer = LeafMasks.of(self.model) or PackedTrees.of(self.model) or self.model
        # Broadcasts pickle classes by name, so broadcast only the plain field values.
        scorer_cls = type(scorer)
        broadcast_fields = SparkSession.active().sparkContext.broadcast(tuple(scorer))
        # Each task gets its own copy of this cache and reuses it across batches.
        scorer_cache = []

        @arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            if not scorer_cache:
                forest = scorer_cls(*broadcast_fields.value)
                scorer_cache.append(
                    forest.remembering()
                    if scorer_cls is LeafMasks
                    else forest.probabilities
                )
            return as_lists(scorer_cache[0](as_matrix(vectors)))

        return predict_proba


def predicted_class(probability: Column, threshold: float | None = None) -> Column:
    """Return the argmax class (lowest on ties) or, given `threshold`, 1 if P(class 1) exceeds it."""
    if threshold is None:
        return (array_position(probability, array_max(probability)) - 1).cast("int")
    return (probability[1] > threshold).cast("int")


def lookup_class_name(index: Column, class_names: Sequence[str]) -> Column:
    """Return the class name for a zero-based index, or null if the index is out of range."""
    return get(string_array_literal(class_names), index)
