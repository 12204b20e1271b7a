"""Queries that compute per-run metrics from the prediction log, without deduplicating its rows."""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import curves, metrics
from coppice.operators.runs import best_runs_by_metric
from coppice.sources.frames import read_table
from coppice.tasks import FRAUD

_BY_RUN = ("run_id",)


def train_test_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each run's train and test accuracy, and the gap that indicates overfitting."""
    return metrics.train_test_accuracy(
        _read_prediction_log(spark, data_folder), _BY_RUN
    )


def confusion_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each run's test rows by actual and predicted class, including zero counts."""
    return metrics.confusion_matrix(_read_test_predictions(spark, data_folder), _BY_RUN)


def classification_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class."""
    report_df = metrics.classification_report(
        _read_test_predictions(spark, data_folder), _BY_RUN
    )
    return report_df.select(
        "run_id", "class_index", "precision", "recall", "f1", "support"
    )


def report_averages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the macro and support-weighted averages of each run's classification report."""
    report_df = metrics.classification_report(
        _read_test_predictions(spark, data_folder), _BY_RUN
    )
    return metrics.report_averages(report_df, _BY_RUN)


def roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each binary classification run."""
    return curves.roc_auc(_read_test_predictions(spark, data_folder), _BY_RUN)


def roc_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each run's false and true positive rates at every distinct score."""
    return curves.roc_curve(_read_test_predictions(spark, data_folder), _BY_RUN)


def approx_roc_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each run's ROC-AUC at a score resolution of 0.001, with a guaranteed error bound."""
    return curves.approximate_roc_auc(
        _read_test_predictions(spark, data_folder), _BY_RUN
    )


def approx_roc_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Approximate each run's ROC curve on a shared 51-point grid for plotting and comparison."""
    return curves.approximate_roc_curve(
        _read_test_predictions(spark, data_folder), _BY_RUN
    )


def pr_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each run's precision-recall AUC, a better metric than ROC-AUC when fraud is rare."""
    return curves.pr_auc(_read_test_predictions(spark, data_folder), _BY_RUN)


def tune_threshold(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the score threshold that maximizes each run's F1 for the fraud class."""
    return curves.best_f1_threshold(_read_test_predictions(spark, data_folder), _BY_RUN)


def recall_at_precision(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each run's highest fraud recall at a minimum precision of 80, 90 and 95 percent."""
    return curves.recall_at_precision(
        _read_test_predictions(spark, data_folder), _BY_RUN
    )


def select_by_metric(spark: SparkSession, data_folder: str) -> DataFrame:
    """Select each experiment's best run per metric: accuracy, F1, recall and ROC-AUC."""
    runs_df = read_table(spark, data_folder, "training_runs")
    return best_runs_by_metric(_read_test_predictions(spark, data_folder), runs_df)


def prediction_vs_actual(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join predictions logged without a label to their late-arriving labels."""
    transactions = read_table(spark, data_folder, "card_transactions")
    outcomes = metrics.join_late_labels(
        _read_prediction_log(spark, data_folder), transactions, FRAUD
    )
    return outcomes.select("run_id", "txn_id", "predicted", "label", "outcome")


def _read_prediction_log(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "prediction_log")


def _read_test_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    return _read_prediction_log(spark, data_folder).filter("is_test")
