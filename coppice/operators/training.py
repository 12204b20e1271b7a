"""Training of random forests and other classifiers with shared preprocessing."""

import math
import threading
from collections.abc import Sequence
from copy import copy

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from coppice.errors import InputError
from coppice.operators.classifier import FEATURES, PROBABILITY, Classifier
from coppice.operators.cleaning import add_derived_columns
from coppice.operators.deep_forest import grow_forest
from coppice.operators.large_forest import BinnedRows
from coppice.operators.oversampling import generate_smote_rows
from coppice.operators.preprocessing import Preprocessor
from coppice.operators.splits import stratified_sample
from coppice.operators.trees import Trees
from coppice.operators.weights import balanced_weights, class_sizes, class_weight_column
from coppice.session import run_in_parallel
from coppice.sources.folders import checkpoint
from coppice.tasks import BALANCED, BALANCED_SUBSAMPLE, SEED, ForestParams, Task

SPARK_ML_MAX_DEPTH = 30
# Larger training sets use `BinnedRows`. The limit is lower for deep trees, whose node counts slow
# down Spark ML's jobs.
SPARK_ML_ROWS = 100_000
SPARK_ML_ROWS_IF_TALL = 10_000
_TALL = 10

DEEP_FOREST_ROWS_SETTING = "spark.coppice.deepForestRows"
# Keeps 300 fraud trees of depth 20 at about four million nodes, half the limit for loading.
DEFAULT_DEEP_FOREST_ROWS = 100_000

# Use up to eight small partitions for training data, then as many large partitions as needed.
_SMALL_PARTITIONS = 8
_SMALL_PARTITION_ROWS = 2_000
_LARGE_PARTITION_ROWS = 250_000

# Up to this depth, re-traversing the trees costs no more than caching node IDs per row and tree.
_SHALLOW_TREE_DEPTH = 5


class _LazyForestModel(RandomForestClassificationModel):
    """Wraps its trees lazily. The base class wraps them eagerly, at 60 JVM calls per tree."""

    @property
    def trees(self) -> list:
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


class TrainingSet:
    """Labelled raw rows with a fitted preprocessor and feature vectors, shared by all classifiers.

    Pass only training rows, and materialize them first because they are read many times.
    Models depend on the data and the seed, not on partitioning, row order or cluster size.
    """

    def __init__(self, rows: DataFrame, task: Task) -> None:
        self.rows = rows
        self.task = task
        derived_df = add_derived_columns(rows, task.derivations)
        preprocessor, self.class_sizes = run_in_parallel(
            rows.sparkSession,
            lambda: Preprocessor.fit(
                derived_df, task.model_numbers, task.categorical, task.imputes
            ),
            lambda: class_sizes(rows, task.label),
        )
        if not self.class_sizes:
            raise InputError(f"there is no usable {task.name} row to train on")
        self.preprocessor = preprocessor.without_summation_noise()
        key_and_label = col(task.key).alias("key"), col(task.label).cast("int").alias(
            "label"
        )
        self.vectors = derived_df.select(
            *key_and_label, self.preprocessor.vector(derived_df).alias("vector")
        )
        self._sparse = None
        if self.preprocessor.is_sparse:
            encoded_df = self.preprocessor.with_ml_vector(derived_df, FEATURES)
            self._sparse = encoded_df.select(*key_and_label, FEATURES)
        self._stored = {}
        self._binned = {}
        self._storing = threading.Lock()

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    def oversampled(self, seed: int = SEED) -> "TrainingSet":
        """Return a copy with its two classes balanced by SMOTE, reusing the fitted preprocessor."""
        synthetic_df = generate_smote_rows(self.vectors, self.class_sizes, seed)
        combined_df = self.vectors.unionByName(synthetic_df, allowMissingColumns=True)
        balanced_set = copy(self)
        key = struct("key", "synthetic_id").alias("key")
        balanced_set.vectors = combined_df.select(key, "label", "vector")
        balanced_set.class_sizes = dict.fromkeys(
            self.class_sizes, max(self.class_sizes.values())
        )
        balanced_set._stored, balanced_set._binned, balanced_set._storing = (
            {},
            {},
            threading.Lock(),
        )
        balanced_set._sparse = None
        return balanced_set

    def fit(self, estimator: Estimator, balanced: bool = False) -> Classifier:
        """Fit any probabilistic Spark ML classifier, optionally with balanced class weights."""
        # Size metadata lets Spark ML skip two passes and keep classes absent from the training data.
        features_metadata = {"ml_attr": {"num_attrs": len(self.preprocessor.positions)}}
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": self.task.n_classes}
        }
        label = col("label")
        is_sparse = self._sparse is not None
        features = col(FEATURES) if is_sparse else array_to_vector("vector")
        train_df = self._examples(is_sparse).select(
            features.alias(FEATURES, metadata=features_metadata),
            label.cast("double").alias("_label", metadata=label_metadata),
            class_weight_column(label, balanced_weights(self.class_sizes)).alias(
                "_weight"
            ),
        )
        estimator = estimator.copy().setFeaturesCol(FEATURES).setLabelCol("_label")
        model = (estimator.setWeightCol("_weight") if balanced else estimator).fit(
            train_df
        )
        model.setProbabilityCol(PROBABILITY).setRawPredictionCol("").setPredictionCol(
            ""
        )
        return self._classifier(model)

    def fit_forest(
        self,
        candidate: ForestParams,
        seed: int = SEED,
        deep_forest_rows: int | None = None,
    ) -> Classifier:
        """Fit a random forest, using all rows if Spark ML's model supports the hyperparameters.

        Spark ML sets a minimum row count per child rather than per node being split, so
        `min_samples_split` is halved and rounded up. On large dense datasets, `BinnedRows` fits
        the same model using far less time and memory.

        Unlimited depth is capped at `SPARK_ML_MAX_DEPTH`, unless `deep_forest_rows` or the session's
        `DEEP_FOREST_ROWS_SETTING` sets a sample size. In that case, and always with per-tree weights
        or an explicit depth above the cap, the forest is fitted on a seeded, stratified sample of
        at most that many rows (default: `DEFAULT_DEEP_FOREST_ROWS`).
        """
        row_limit = deep_forest_rows or self.rows.sparkSession.conf.get(
            DEEP_FOREST_ROWS_SETTING, None
        )
        depth = candidate.max_depth
        if depth is None:
            depth = math.inf if row_limit else SPARK_ML_MAX_DEPTH
        if _is_deep(candidate, depth):
            return self._fit_deep_forest(
                candidate, seed, int(row_limit or DEFAULT_DEEP_FOREST_ROWS)
            )
        if self._is_counted(depth):
            binned_rows = self._binned_rows(candidate.class_weight == BALANCED)
            return self._classifier(binned_rows.fit(candidate, depth, seed))
        forest = _Forest(
            numTrees=candidate.n_estimators,
            maxDepth=depth,
            minInstancesPerNode=math.ceil(candidate.min_samples_split / 2),
            featureSubsetStrategy=str(math.isqrt(len(self.preprocessor.positions))),
            cacheNodeIds=depth > _SHALLOW_TREE_DEPTH,
            seed=seed,
        )
        return self.fit(forest, balanced=candidate.class_weight == BALANCED)

    def fit_forests(self, candidates: Sequence[ForestParams]) -> list[Classifier]:
        """Fit a forest for each candidate. On large datasets, they share one pass per tree level."""
        for candidate in candidates:
            depth = candidate.max_depth
            if (
                depth is not None
                and not _is_deep(candidate, depth)
                and self._is_counted(depth)
            ):
                self._binned_rows(candidate.class_weight == BALANCED).expect(
                    candidate, depth, SEED
                )
        return [self.fit_forest(candidate) for candidate in candidates]

    def _is_counted(self, depth: int) -> bool:
        is_large = self.n_rows > (
            SPARK_ML_ROWS_IF_TALL if depth > _TALL else SPARK_ML_ROWS
        )
        return is_large and depth > 0 and self._sparse is None

    def _fit_deep_forest(
        self, candidate: ForestParams, seed: int, max_rows: int
    ) -> Classifier:
        classes = range(self.task.n_classes)
        global_weights = balanced_weights(self.class_sizes)
        weights = {
            None: [1.0 for _ in classes],
            BALANCED: [global_weights.get(label, 0.0) for label in classes],
            BALANCED_SUBSAMPLE: None,
        }[candidate.class_weight]
        if self.n_rows <= max_rows:
            train_df = self._examples()
        else:
            sample_df = stratified_sample(self.vectors, "key", "label", max_rows, seed)
            train_df = _stored(sample_df, max_rows)
        trees = grow_forest(train_df, len(classes), candidate, weights, seed)
        return self._classifier(trees, train_df.select(col("key").alias(self.task.key)))

    def _examples(self, sparse: bool = False) -> DataFrame:
        vectors_df = self._sparse if sparse else self.vectors
        with self._storing:
            if sparse not in self._stored:
                self._stored[sparse] = _stored(vectors_df, self.n_rows)
            return self._stored[sparse]

    def _binned_rows(self, balanced: bool) -> BinnedRows:
        global_weights = balanced_weights(self.class_sizes)
        classes = range(self.task.n_classes)
        weights = [
            global_weights.get(label, 0.0) if balanced else 1.0 for label in classes
        ]
        with self._storing:
            if balanced not in self._binned:
                self._binned[balanced] = BinnedRows(self.vectors, self.n_rows, weights)
            return self._binned[balanced]

    def _classifier(
        self, model: Trees | Transformer, keys: DataFrame | None = None
    ) -> Classifier:
        task = self.task
        return Classifier(
            self.preprocessor, model, task.derivations, task.class_names, keys
        )


def _is_deep(candidate: ForestParams, depth: float) -> bool:
    return depth > SPARK_ML_MAX_DEPTH or candidate.class_weight == BALANCED_SUBSAMPLE


def _stored(vectors_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by key, then checkpoint.

    Spark ML samples by partition and row position, so the keys must determine both.
    """
    n_small_partitions = min(
        _SMALL_PARTITIONS, math.ceil(n_rows / _SMALL_PARTITION_ROWS)
    )
    n_partitions = max(n_small_partitions, math.ceil(n_rows / _LARGE_PARTITION_ROWS))
    return checkpoint(
        vectors_df.repartition(n_partitions, "key").sortWithinPartitions("key")
    )
