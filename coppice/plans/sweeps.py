"""Hyperparameter sweeps that select the best forest by train/test split or cross-validation."""

import logging
from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from coppice.errors import InputError
from coppice.operators import curves, metrics, splits
from coppice.operators.classifier import Classifier, predicted_class
from coppice.operators.cleaning import select_labelled_rows
from coppice.operators.training import TrainingSet
from coppice.session import parallel_map
from coppice.sources.artifacts import load_classifier, save_classifier
from coppice.sources.folders import checkpoint, materialize_as_parquet
from coppice.sources.frames import create_local_dataframe
from coppice.tasks import ForestParams, Task

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = """
    run_seq int, run_name string, n_train bigint, n_test bigint, accuracy double, roc_auc double,
    train_acc double, model_uri string, is_best boolean
"""
_FOLD_RESULTS_SCHEMA = """
    run_seq int, fold int, run_name string, n_rows bigint, n_test bigint, accuracy double,
    mean_accuracy double, is_best boolean
"""


class Comparison(NamedTuple):
    """Sweep results, one row per candidate, and the best classifier reloaded from its artifact."""

    results: DataFrame
    best: Classifier


def split_train_test(df: DataFrame, task: Task, stratified: bool = True) -> DataFrame:
    """Materialize the task's labelled rows for repeated reads and add an `is_test` flag."""
    labelled_df = materialize_as_parquet(select_labelled_rows(df, task))
    return splits.split(labelled_df, task.key, task.label if stratified else None)


def build_training_set(split_df: DataFrame, task: Task) -> TrainingSet:
    """Build a training set from the non-test rows, fitting preprocessing on those rows only."""
    return TrainingSet(split_df.filter(~col("is_test")), task)


def predict_labelled(
    classifier: Classifier, df: DataFrame, task: Task, threshold: float | None = None
) -> DataFrame:
    """Score labelled rows, adding the `actual`, `predicted` and `score` columns used by metrics."""
    return classifier.score(df, threshold).withColumns(
        {
            "actual": col(task.label).cast("int"),
            "predicted": col("prediction"),
            "score": col("probability")[1],
        }
    )


def predict_labelled_by_model(
    classifiers: Mapping[str, Classifier],
    df: DataFrame,
    task: Task,
    model_id_col: str = "run_id",
    threshold: float | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `actual`, `predicted` and `score` per row and model, identified by `model_id_col`."""
    prediction_structs = []
    for index, (model_id, classifier) in enumerate(classifiers.items()):
        probability_col = f"_probability_{index}"
        df = classifier.with_probability(df, probability_col)
        prediction_structs.append(
            struct(
                lit(model_id).alias(model_id_col),
                col(probability_col).alias("probability"),
            )
        )
    probability = col("probability")
    return df.select(task.label, *keep, inline(array(*prediction_structs))).select(
        model_id_col,
        *keep,
        col(task.label).cast("int").alias("actual"),
        predicted_class(probability, threshold).alias("predicted"),
        probability[1].alias("score"),
    )


def evaluate_classifier(
    classifier: Classifier, split_df: DataFrame, task: Task
) -> dict[str, float]:
    """Return train and test row counts and accuracy, plus test ROC-AUC for binary tasks."""
    return evaluate_classifiers([classifier], split_df, task)[0]


def evaluate_classifiers(
    classifiers: Sequence[Classifier], split_df: DataFrame, task: Task
) -> list[dict[str, float]]:
    """Return the `evaluate_classifier` metrics for several classifiers, scored in a single pass."""
    classifiers_by_id = {
        str(index): classifier for index, classifier in enumerate(classifiers)
    }
    scored_df = predict_labelled_by_model(
        classifiers_by_id, split_df, task, "number", keep=["is_test"]
    )
    if task.n_classes == 2:
        scored_df = checkpoint(scored_df)
    metrics_df = metrics.train_test_accuracy(scored_df, ["number"]).drop("gap")
    if task.n_classes == 2:
        auc_df = curves.roc_auc(scored_df.filter("is_test"), ["number"]).select(
            "number", "roc_auc"
        )
        metrics_df = metrics_df.join(auc_df, "number", "left")
    metrics_by_id = dict(
        metrics_df.select("number", struct(*metrics_df.columns[1:])).collect()
    )
    return [metrics_by_id[model_id].asDict() for model_id in classifiers_by_id]


def compare_candidates(
    split_df: DataFrame, task: Task, model_folder: str
) -> Comparison:
    """Fit, evaluate and save each of the task's candidates on one split, and reload the best.

    The best model is selected by test accuracy, so its reported accuracy is slightly optimistic.
    """
    spark = split_df.sparkSession
    training = build_training_set(split_df, task)

    def fit_and_save(
        indexed_candidate: tuple[int, ForestParams],
    ) -> tuple[Classifier, dict]:
        run_seq, candidate = indexed_candidate
        classifier = training.fit_forest(candidate)
        # Run names omit two hyperparameters, so include `run_seq` to avoid path collisions.
        model_uri = f"{model_folder}/{run_seq}/pipeline_{candidate.run_name}"
        save_classifier(spark, classifier, model_uri)
        return classifier, dict(
            run_seq=run_seq, run_name=candidate.run_name, model_uri=model_uri
        )

    classifiers, runs = zip(
        *parallel_map(spark, fit_and_save, enumerate(task.candidates, start=1))
    )
    results = [
        run | run_metrics
        for run, run_metrics in zip(
            runs, evaluate_classifiers(classifiers, split_df, task)
        )
    ]
    log.info("candidates: %s", results)
    best_result = results[_argmax([result["accuracy"] for result in results])]
    flagged_results = [
        result | {"is_best": result is best_result} for result in results
    ]
    best_classifier = load_classifier(spark, best_result["model_uri"])
    return Comparison(
        create_local_dataframe(spark, flagged_results, _RESULTS_SCHEMA), best_classifier
    )


def cross_validate(
    df: DataFrame, task: Task, model_folder: str, n_folds: int = 5
) -> DataFrame:
    """Evaluate every candidate on shared stratified folds; refit the best on all rows and save it.

    Returns one row per candidate and fold. Preprocessing is refitted for each fold.
    """
    spark = df.sparkSession
    labelled_df = materialize_as_parquet(select_labelled_rows(df, task))
    full_training = TrainingSet(labelled_df, task)
    if full_training.n_rows < n_folds:
        raise InputError(f"{n_folds} folds need at least as many rows")
    folds_df = materialize_as_parquet(
        splits.assign_folds(labelled_df, task.key, task.label, n_folds)
    )

    def run_fold(fold: int) -> list[tuple[int, float]]:
        training = TrainingSet(folds_df.filter(col("fold") != fold), task)
        test_df = folds_df.filter(col("fold") == fold).withColumn("is_test", lit(True))
        forests = training.fit_forests(task.candidates)
        return [
            (result["n_test"], result["accuracy"])
            for result in evaluate_classifiers(forests, test_df, task)
        ]

    results_by_candidate = list(zip(*parallel_map(spark, run_fold, range(n_folds))))
    mean_accuracies = [
        fmean(accuracy for _, accuracy in folds) for folds in results_by_candidate
    ]
    best_index = _argmax(mean_accuracies)
    save_classifier(
        spark, full_training.fit_forest(task.candidates[best_index]), model_folder
    )
    results = [
        {
            "run_seq": index + 1,
            "fold": fold,
            "run_name": candidate.run_name,
            "n_rows": full_training.n_rows,
            "n_test": n_test,
            "accuracy": accuracy,
            "mean_accuracy": mean_accuracies[index],
            "is_best": index == best_index,
        }
        for index, candidate in enumerate(task.candidates)
        for fold, (n_test, accuracy) in enumerate(results_by_candidate[index])
    ]
    return create_local_dataframe(spark, results, _FOLD_RESULTS_SCHEMA)


def _argmax(values: Sequence[float]) -> int:
    return values.index(max(values))
