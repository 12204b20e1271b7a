"""Queries that read a table as a stream, process all available data and return the output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.folders import work_folder
from coppice.sources.frames import read_table, table_path
from coppice.sources.store import Store
from coppice.streaming import loading, monitoring, serving
from coppice.tasks import FLOWER, FRAUD

DEPLOYMENT_TIME = datetime(2025, 4, 1)


def stream_scoring(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each request once with the production flower model, or mark it as rejected."""
    source = table_path(data_folder, "predict_requests")
    output = work_folder(spark, "responses")
    store = Store(spark, data_folder)
    serving.start_request_scoring(
        source, store, FLOWER.address(), output
    ).awaitTermination()
    return serving.responses_table(spark, output).read()


def stream_alias_switch(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score valid requests, restarting with staging promoted to production at `DEPLOYMENT_TIME`."""
    requests = read_table(spark, data_folder, "predict_requests")
    store = Store(spark, data_folder).copy_to(
        work_folder(spark, "store"),
        "model_versions",
        "alias_events",
        borrow=["saved_models"],
    )
    output = work_folder(spark, "responses")
    responses = serving.replay_deployment(requests, store, DEPLOYMENT_TIME, output)
    return responses.filter("accepted").drop("accepted", "class_name")


def stream_transaction_scoring(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one alert for each transaction flagged by the production fraud model."""
    source = table_path(data_folder, "card_transactions")
    output = work_folder(spark, "alerts")
    store = Store(spark, data_folder)
    serving.start_fraud_alerts(
        source, store, FRAUD.address(), output
    ).awaitTermination()
    return serving.alerts_table(spark, output).read()


def stream_file_loading(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest each transaction CSV file once on arrival and return the ingestion ledger."""
    source = table_path(data_folder, "data_files")
    output = work_folder(spark, "fraud_files")
    loading.start_file_loading(
        spark, source, FRAUD, output, FRAUD.csv_prefix
    ).awaitTermination()
    return (
        loading.ledger_table(spark, output)
        .read()
        .withColumnRenamed("n_positive", "n_fraud")
    )


def stream_run_tracking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the state of each run from the stream of tracking calls."""
    source = table_path(data_folder, "tracking_calls")
    output = work_folder(spark, "run_states")
    monitoring.start_run_tracking(spark, source, output).awaitTermination()
    return monitoring.run_states_table(spark, output).read()


def stream_alias_state(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the current alias assignments from the stream of alias events."""
    source = table_path(data_folder, "alias_events")
    output = work_folder(spark, "aliases")
    monitoring.start_alias_tracking(
        Store(spark, data_folder), source, output
    ).awaitTermination()
    return monitoring.aliases_table(spark, output).read()


def stream_daily_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each run's daily test accuracy from the stream of logged predictions."""
    source = table_path(data_folder, "prediction_log")
    output = work_folder(spark, "accuracy")
    monitoring.start_daily_accuracy(spark, source, output).awaitTermination()
    return monitoring.daily_accuracy_table(spark, output).read()
