"""Queries for request validation, and for scoring and evaluation with the store's saved models."""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import splits
from coppice.operators.cleaning import select_labelled_rows
from coppice.operators.requests import assemble_features
from coppice.plans import evaluation, serving
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table
from coppice.sources.models import load_model
from coppice.sources.store import Store
from coppice.tasks import FLOWER, FRAUD


def validate_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate each request and report an error for every invalid field."""
    validated = serving.validate_requests(
        _read_requests(spark, data_folder), work_folder(spark, "requests")
    )
    return validated.select("request_id", "is_valid", "errors")


def bind_request_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assemble valid requests into feature vectors in model order and flag those out of range."""
    assembled = assemble_features(
        serving.checked_requests(_read_requests(spark, data_folder)), FLOWER.numeric
    )
    return assembled.select("request_id", "features", "in_range")


def score_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each valid request with the production flower model and include a JSON response."""
    store = Store(spark, data_folder)
    output = work_folder(spark, "responses")
    return serving.score_requests(
        _read_requests(spark, data_folder), store, FLOWER.address(), output
    )


def score_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score every transaction from its raw columns with the production fraud model."""
    transactions = _read_transactions(spark, data_folder)
    output = work_folder(spark, "scores")
    return serving.score_transactions(
        transactions, Store(spark, data_folder), FRAUD.address(), output
    )


def preview_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return labels and production model predictions for five shuffled flower test samples."""
    classifier = load_model(Store(spark, data_folder), FLOWER.address()).classifier
    samples = select_labelled_rows(
        read_table(spark, data_folder, "flower_samples"), FLOWER
    )
    return evaluation.preview_test_predictions(
        classifier, splits.split(samples, FLOWER.key, FLOWER.label), FLOWER
    )


def evaluate_aliased_models(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the accuracy of each saved model with an alias on all labelled rows of its task."""
    tables = {
        FRAUD: _read_transactions(spark, data_folder),
        FLOWER: read_table(spark, data_folder, "flower_samples"),
    }
    return evaluation.evaluate_aliases(Store(spark, data_folder), tables)


def saved_model_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate every saved fraud model on the current labelled transactions.

    The report includes confusion matrix counts, accuracy, precision, recall, F1 and ROC-AUC.
    """
    saved_models = read_table(spark, data_folder, "saved_models")
    return evaluation.report_saved_fraud_models(
        saved_models, _read_transactions(spark, data_folder)
    )


def compare_live_versions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count requests for each pair of classes predicted by the production and staging models."""
    return evaluation.compare_live_versions(
        Store(spark, data_folder), _read_requests(spark, data_folder)
    )


def report_by_merchant(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the production fraud model's flagged count and classification metrics by merchant."""
    classifier = load_model(Store(spark, data_folder), FRAUD.address()).classifier
    report = evaluation.report_by_segment(
        _read_transactions(spark, data_folder), classifier, "merchant_id"
    )
    return report.withColumnRenamed("n_rows", "n_transactions").drop("f1")


def _read_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "predict_requests")


def _read_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "card_transactions")
