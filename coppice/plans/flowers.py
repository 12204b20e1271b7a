"""Training jobs for flower species classification."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from coppice.operators import cleaning, csv_tables
from coppice.operators.pins import compare_with_pins
from coppice.operators.training import TrainingSet
from coppice.plans import sweeps
from coppice.plans.evaluation import preview_test_predictions
from coppice.sources.artifacts import load_classifier, save_classifier
from coppice.sources.data_folders import DataFolder, is_csv
from coppice.sources.folders import checkpoint
from coppice.sources.inputs import keyed_by_line
from coppice.sources.tables import Table
from coppice.tasks import FLOWER, ForestParams

log = logging.getLogger(__name__)

SMALL_FOREST = FLOWER.candidate("n100_d3")


class FlowerComparison(NamedTuple):
    """One `results` row per candidate, and a `preview` of five test predictions by the best model."""

    results: DataFrame
    preview: DataFrame


def train_and_compare(samples_df: DataFrame, model_dir: str) -> FlowerComparison:
    """Compare the four forests on one split and preview five test predictions from the best model.

    Writes one artifact per candidate and a `preview` table to `model_dir`.
    """
    split_df = sweeps.split_train_test(samples_df, FLOWER)
    results_df, best_model = sweeps.compare_candidates(split_df, FLOWER, model_dir)
    preview_table = Table(samples_df.sparkSession, f"{model_dir}/preview")
    preview_table.replace(preview_test_predictions(best_model, split_df, FLOWER))
    log.info("predictions of the best forest: %s", preview_table.read().collect())
    return FlowerComparison(results_df.drop("roc_auc"), preview_table.read())


def holdout_scores(samples_df: DataFrame, candidate: ForestParams) -> DataFrame:
    """Fit one forest on the training set and score both the training and test rows."""
    split_df = sweeps.split_train_test(samples_df, FLOWER)
    scored_df = (
        sweeps.build_training_set(split_df, FLOWER)
        .fit_forest(candidate)
        .score(split_df)
    )
    return scored_df.select(
        FLOWER.key, FLOWER.label, "is_test", "prediction", "probability"
    )


def save_and_reload(
    samples_df: DataFrame, model_dir: str, candidate: ForestParams = SMALL_FOREST
) -> DataFrame:
    """Fit on all labelled samples and save; score every sample before and after reloading."""
    training_set = TrainingSet(
        checkpoint(cleaning.select_labelled_rows(samples_df, FLOWER)), FLOWER
    )
    fitted_model = training_set.fit_forest(candidate)
    save_classifier(samples_df.sparkSession, fitted_model, model_dir)
    loaded_model = load_classifier(samples_df.sparkSession, model_dir)
    features_df = cleaning.select_feature_rows(samples_df, FLOWER, FLOWER.label)
    scored_df = loaded_model.score(
        fitted_model.score(features_df, suffix="_before"), suffix="_after"
    )
    return scored_df.select(
        FLOWER.key,
        FLOWER.label,
        *(
            "prediction_before",
            "probability_before",
            "prediction_after",
            "probability_after",
        ),
    )


def train_from_pinned_files(
    folder: DataFolder,
    pins_df: DataFrame,
    output_dir: str,
    prefix: str = "",
    candidate: ForestParams = SMALL_FOREST,
) -> DataFrame:
    """Train on CSV files matching their pinned checksums and return one row of counts and accuracy.

    `<output_dir>/files` lists every CSV file under the prefix, with a `reason` if it was skipped.
    The `<output_dir>/model` artifact records the paths and checksums of its training files.
    """
    spark = pins_df.sparkSession
    manifest_df = folder.manifest().filter(is_csv(prefix))
    pin_status_df = checkpoint(
        compare_with_pins(manifest_df, pins_df.filter(is_csv(prefix)))
    )
    verified_folder = folder.only(pin_status_df.filter("status = 'ok'").select("path"))
    validated_df = checkpoint(
        csv_tables.validate_lines(verified_folder.csv_lines(prefix), FLOWER.csv_columns)
    )
    skip_reason = (
        when(col("status") == "new", "the file is not pinned")
        .when(col("status") == "changed", "the file differs from its pin")
        .otherwise(col("reason"))
    )
    existing_files_df = pin_status_df.filter("status <> 'missing'")
    file_status_df = existing_files_df.join(
        csv_tables.get_file_statuses(validated_df), "path", "left"
    )
    file_status_df = file_status_df.select(
        "path", "md5", "size", skip_reason.alias("reason")
    )
    files_df = Table(spark, f"{output_dir}/files").replace(file_status_df).read()
    training_files_df = files_df.filter(col("reason").isNull()).drop("reason")

    accepted_df = csv_tables.accepted_rows(validated_df)
    split_df = sweeps.split_train_test(
        keyed_by_line(accepted_df, FLOWER), FLOWER, stratified=False
    )
    classifier = sweeps.build_training_set(split_df, FLOWER).fit_forest(candidate)
    save_classifier(
        spark, classifier, f"{output_dir}/model", {"training_files": training_files_df}
    )
    metrics = sweeps.evaluate_classifier(classifier, split_df, FLOWER)
    return files_df.agg(
        count_if(col("reason").isNull()).alias("n_files"),
        count("reason").alias("n_files_skipped"),
        lit(metrics["n_train"]).cast("bigint").alias("n_train"),
        lit(metrics["n_test"]).cast("bigint").alias("n_test"),
        lit(metrics["accuracy"]).cast("double").alias("accuracy"),
    )
