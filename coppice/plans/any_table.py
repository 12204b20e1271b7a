"""Training on any labelled table, with its numeric columns as the features."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, md5, struct, to_json

from coppice.errors import InputError
from coppice.functions.text import named, string_array_literal
from coppice.operators import cleaning, splits
from coppice.operators.classifier import Classifier, lookup_class_name
from coppice.plans import sweeps
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small
from coppice.sources.tables import Table
from coppice.tasks import SHALLOW_FORESTS, Task

_KEY, _CLASS = "_row", "_class"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


class TableComparison(NamedTuple):
    """One `results` row per candidate, and the best model's `scores` for the input table."""

    results: DataFrame
    scores: DataFrame


def infer_features(
    table: DataFrame, label: str, ids: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the numeric column names in schema order, excluding the label and ID columns."""
    cleaning.require_columns(table, [label, *ids])
    features = cleaning.select_numeric_columns(table).drop(label, *ids).columns
    if not features:
        raise InputError("the input has no numeric column besides its label and ids")
    return tuple(features)


def train_and_compare(
    table: DataFrame, label: str, ids: Sequence[str], model_dir: str
) -> TableComparison:
    """Compare four shallow forests on one unstratified split and score the table with the best.

    Each distinct label is a class. Before training, rows are deduplicated, and those with a missing
    label or a missing or non-finite feature are dropped. Writes one artifact per candidate to
    `model_dir`, plus a `scores` table with a prediction for each row that has all features.
    """
    features = infer_features(table, label, ids)
    task = Task("table", _KEY, _CLASS, features, candidates=SHALLOW_FORESTS)
    # Use a full-row hash as a surrogate key, replacing columns needed only to distinguish rows.
    row_hash = md5(to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS)).alias(_KEY)
    keyed_df = table.select(
        row_hash, named(label).alias(_CLASS), *map(named, task.numeric)
    )
    keyed_df = checkpoint(repartition_if_small(keyed_df.distinct(), _KEY))
    complete_df = cleaning.drop_incomplete_rows(keyed_df).filter(
        cleaning.has_all_features(task)
    )

    labels_df = complete_df.select(_CLASS).distinct().limit(splits.MAX_CLASSES + 1)
    classes = sorted(labels_df.withColumn("name", col(_CLASS).cast("string")).collect())
    if not 0 < len(classes) <= splits.MAX_CLASSES:
        raise InputError(
            f"{label} must hold 1 to {splits.MAX_CLASSES} classes in complete rows"
        )
    task = replace(task, class_names=tuple(row.name for row in classes))
    class_index = (
        array_position(
            string_array_literal(task.class_names), col(_CLASS).cast("string")
        )
        - 1
    )
    split_df = splits.split(complete_df.withColumn(_CLASS, class_index), _KEY)
    results_df, best_model = sweeps.compare_candidates(split_df, task, model_dir)

    scores_table = Table(table.sparkSession, f"{model_dir}/scores")
    scores_table.replace(
        _score_rows(
            best_model, table.filter(cleaning.has_all_features(task)), ids, task
        )
    )
    n_dropped = lit(keyed_df.count()) - col("n_train") - col("n_test")
    summary_df = results_df.withColumns(
        {"features": string_array_literal(task.numeric), "n_dropped": n_dropped}
    )
    return TableComparison(summary_df, scores_table.read())


def _score_rows(
    classifier: Classifier, rows: DataFrame, ids: Sequence[str], task: Task
) -> DataFrame:
    """Score rows, identifying them by their ID columns, or by their features if `ids` is empty."""
    scored_df = classifier.score(
        rows.select(*map(named, (*ids, *task.numeric))), suffix="_of_class"
    )
    return scored_df.select(
        *map(named, ids or task.numeric),
        lookup_class_name(col("prediction_of_class"), classifier.class_names).alias(
            "predicted_class"
        ),
        "probability_of_class",
    )
