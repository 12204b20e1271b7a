"""Jobs that evaluate trained models. Multiple models are scored in each pass over the data."""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.operators import cleaning, curves, metrics, registry, splits
from coppice.operators.classifier import Classifier
from coppice.operators.relational import join_lookup
from coppice.plans.serving import checked_requests
from coppice.plans.sweeps import predict_labelled, predict_labelled_by_model
from coppice.sources.folders import checkpoint
from coppice.sources.frames import create_local_dataframe
from coppice.sources.models import load_model, saved_classifiers
from coppice.sources.store import Store
from coppice.tasks import FLOWER, FRAUD, PRODUCTION, STAGING, Task

# Round scores before comparing so that the summation order across trees does not break ties.
SCORE_DECIMALS = 9

_ACCURACY_SCHEMA = "run_id string, n_rows bigint, n_correct bigint, accuracy double"
_REPORT_SCHEMA = """
    run_id string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, precision double,
    recall double, f1 double, roc_auc double
"""


def preview_test_predictions(
    classifier: Classifier, split_df: DataFrame, task: Task, count: int = 5
) -> DataFrame:
    """Return predictions and true labels for the first `count` rows of the shuffled test set."""
    scored_df = classifier.score(splits.first_test_rows(split_df, task.key, count))
    is_correct = col("prediction") == col(task.label)
    return scored_df.select(
        "row_no", task.key, task.label, "prediction", is_correct.alias("is_correct")
    )


def evaluate_aliases(store: Store, datasets: Mapping[Task, DataFrame]) -> DataFrame:
    """Compute accuracy on the task's labelled rows for each alias whose run is in `saved_models`."""
    aliases_df = registry.get_current_aliases(
        store.alias_events.read(), store.model_versions.read()
    )
    models_df = store.saved_models.read()
    aliases_df = checkpoint(aliases_df.join(models_df, "run_id", "left_semi"))
    aliased_models_df = models_df.join(aliases_df, "run_id", "left_semi")
    metrics_df = _evaluate_saved_models(
        aliased_models_df,
        datasets,
        lambda df: metrics.accuracy(df, ["run_id"]),
        _ACCURACY_SCHEMA,
    )
    results_df = join_lookup(
        aliases_df, metrics_df.fillna(0, ["n_rows", "n_correct"]), ["run_id"], "inner"
    )
    return results_df.select(
        "model_name", "alias", "version", "n_rows", "n_correct", "accuracy"
    )


def report_saved_fraud_models(
    models_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Report confusion counts, rates and ROC-AUC per saved fraud model on labelled transactions."""

    def compute_report(scored_df: DataFrame) -> DataFrame:
        rounded_df = scored_df.withColumn("score", F.round("score", SCORE_DECIMALS))
        return curves.binary_report(rounded_df, ["run_id"])

    reports_df = _evaluate_saved_models(
        models_df, {FRAUD: transactions_df}, compute_report, _REPORT_SCHEMA
    )
    return reports_df.fillna(
        0, [name for name in reports_df.columns if name != "roc_auc"]
    )


def report_by_segment(
    transactions_df: DataFrame, classifier: Classifier, segment_col: str
) -> DataFrame:
    """Report a fraud model's detection metrics, grouped by `segment_col`."""
    extra_cols = [
        name for name in (segment_col, FRAUD.label) if name not in FRAUD.features
    ]
    features_df = cleaning.select_feature_rows(transactions_df, FRAUD, *extra_cols)
    return metrics.detection_report(
        predict_labelled(classifier, features_df, FRAUD), [segment_col]
    )


def compare_live_versions(
    store: Store, requests_df: DataFrame, task: Task = FLOWER
) -> DataFrame:
    """Count valid requests for every possible pair of production and staging predictions."""
    models = {
        alias: load_model(store, task.address(alias)) for alias in (PRODUCTION, STAGING)
    }
    valid_df = checked_requests(requests_df, task).filter("is_valid")
    for alias, model in models.items():
        valid_df = model.classifier.score(valid_df, suffix=f"_{alias}")
        valid_df = valid_df.withColumnRenamed(
            f"prediction_{alias}", f"{alias}_prediction"
        )
    keys = [f"{alias}_prediction" for alias in models]
    class_pairs = [
        dict(zip(keys, pair)) for pair in product(range(task.n_classes), repeat=2)
    ]
    pairs_df = create_local_dataframe(
        store.spark, class_pairs, ", ".join(f"{key} int" for key in keys)
    )
    version_cols = {
        f"{alias}_version": lit(model.version).cast("bigint")
        for alias, model in models.items()
    }
    counts_df = valid_df.groupBy(*keys).agg(F.count("*").alias("n_requests"))
    return (
        pairs_df.withColumns(version_cols)
        .join(counts_df, keys, "left")
        .fillna(0, "n_requests")
    )


def _evaluate_saved_models(
    models_df: DataFrame,
    datasets: Mapping[Task, DataFrame],
    compute_metrics: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Return one row per saved model of the given tasks, with null metrics if no rows are labelled.

    Each batch of models is evaluated eagerly so its memory can be freed before the next is loaded.
    """
    metrics_df = create_local_dataframe(models_df.sparkSession, [], schema)
    for task, df in datasets.items():
        labelled_df = cleaning.select_labelled_rows(df, task)
        for batch in saved_classifiers(models_df.filter(col("task") == task.name)):
            batch_metrics_df = compute_metrics(
                predict_labelled_by_model(batch, labelled_df, task)
            )
            metrics_df = metrics_df.union(
                checkpoint(batch_metrics_df.select(*metrics_df.columns))
            )
    task_models_df = models_df.filter(
        col("task").isin(*[task.name for task in datasets])
    )
    return task_models_df.select("run_id").join(metrics_df, "run_id", "left")
