"""Experiment and run queries. Those that apply tracking calls work on a copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.functions.addresses import build_run_uri
from coppice.operators import runs
from coppice.plans import tracking
from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table
from coppice.sources.store import Store
from coppice.tasks import FLOWER


def ensure_experiments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create any missing experiments named in start calls and return all experiments."""
    root = work_folder(spark, "store")
    store = Store(spark, data_folder).copy_to(
        root, "experiments", borrow=["training_runs"]
    )
    return tracking.ensure_experiments(store, _read_tracking_calls(spark, data_folder))


def log_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert runs from the tracking calls and return all runs."""
    root = work_folder(spark, "store")
    store = Store(spark, data_folder).copy_to(root, "experiments", "training_runs")
    return tracking.log_runs(store, _read_tracking_calls(spark, data_folder))


def log_params(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each run's write-once parameters with counts of rejected overwrites."""
    output = work_folder(spark, "params")
    return tracking.log_params(
        _read_runs(spark, data_folder), _read_tracking_calls(spark, data_folder), output
    )


def log_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest value of each metric per run."""
    output = work_folder(spark, "metrics")
    return tracking.log_metrics(
        _read_runs(spark, data_folder), _read_tracking_calls(spark, data_folder), output
    )


def experiment_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the flower experiment's runs that have an accuracy metric, with their model URIs."""
    experiments = read_table(spark, data_folder, "experiments")
    experiment_id = runs.find_experiment(experiments, FLOWER.experiment)
    flower_runs = _read_runs(spark, data_folder).filter(
        col("experiment_id") == experiment_id
    )
    model_uri = build_run_uri(col("run_id")).alias("model_uri")
    return runs.runs_with_metric(flower_runs).select(
        "run_id", "experiment_id", "run_name", "accuracy", model_uri
    )


def run_leaderboard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank runs by accuracy within each experiment and include the experiment's run count."""
    return runs.leaderboard(_read_runs(spark, data_folder))


def best_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each experiment's best run and runner-up, breaking ties by earliest start time."""
    return runs.best_and_runner_up(_read_runs(spark, data_folder))


def run_names(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive each run's name from its parameters and count the configurations sharing it."""
    return runs.derive_run_names(_read_runs(spark, data_folder))


def format_results(spark: SparkSession, data_folder: str) -> DataFrame:
    """Format each run's results as an aligned report line and its accuracy as a percentage."""
    return runs.format_report_lines(_read_runs(spark, data_folder))


def overfit_by_candidate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare random forest hyperparameters across all runs by test accuracy and train-test gap."""
    return runs.overfitting_by_params(_read_runs(spark, data_folder))


def _read_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "training_runs")


def _read_tracking_calls(spark: SparkSession, data_folder: str) -> DataFrame:
    return read_table(spark, data_folder, "tracking_calls")
