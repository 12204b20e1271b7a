"""Streaming model serving. Models load once at startup, so alias changes apply on restart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from coppice.operators.requests import (
    score_requests,
    parse_requests,
    rejected_requests,
    clear_valid_bodies,
)
from coppice.plans.releases import set_alias
from coppice.plans.serving import ANSWER_COLUMNS, with_fraud_scores
from coppice.sources import schemas
from coppice.sources.frames import timestamp_ntz_literal
from coppice.sources.models import load_model
from coppice.sources.store import Store
from coppice.sources.tables import Table
from coppice.streaming.runner import deduplicate_stream, parquet_stream, start
from coppice.tasks import FLOWER, FRAUD, PRODUCTION, STAGING, Task

_RESPONSES_SCHEMA = """
    request_id bigint, accepted boolean, model_version bigint, prediction int, class_name string,
    probability array<double>
"""
_ALERTS_SCHEMA = """
    txn_id bigint, card_id bigint, occurred_at timestamp_ntz, model_version bigint,
    fraud_probability double
"""


def responses_table(spark: SparkSession, output: str) -> Table:
    """Return the responses table: one row per request, with null results unless `accepted`."""
    return Table(spark, f"{output}/responses", _RESPONSES_SCHEMA)


def alerts_table(spark: SparkSession, output: str) -> Table:
    """Return the alerts table: one row per transaction predicted to be fraudulent."""
    return Table(spark, f"{output}/alerts", _ALERTS_SCHEMA)


def start_request_scoring(
    source_path: str,
    store: Store,
    model_uri: str,
    output: str,
    interval: str | None = None,
    task: Task = FLOWER,
) -> StreamingQuery:
    """Respond once to each incoming request; also write invalid ones to `<output>/quarantine`."""
    classifier, version = load_model(store, model_uri)
    requests = parquet_stream(store.spark, source_path, schemas.PREDICT_REQUESTS)
    deduplicated = deduplicate_stream(
        requests.select("request_id", "body"), "request_id"
    )
    parsed = clear_valid_bodies(parse_requests(deduplicated, task.numeric))
    scored = score_requests(parsed, classifier, version, task.class_names)

    def select_responses(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "request_id", col("is_valid").alias("accepted"), *ANSWER_COLUMNS
        )

    outputs = [
        (Table(store.spark, f"{output}/quarantine"), rejected_requests),
        (responses_table(store.spark, output), select_responses),
    ]
    return start(scored, outputs, f"{output}/progress", interval)


def start_fraud_alerts(
    source_path: str,
    store: Store,
    model_uri: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert for each incoming transaction predicted to be fraudulent.

    Deduplication runs after scoring, so only alerts are shuffled and tracked in state.
    """
    model = load_model(store, model_uri)
    transactions = parquet_stream(store.spark, source_path, schemas.CARD_TRANSACTIONS)
    flagged = with_fraud_scores(transactions, model).filter(col("prediction") == 1)
    alerts = flagged.select(
        FRAUD.key, "card_id", "occurred_at", "model_version", "fraud_probability"
    )
    outputs = [(alerts_table(store.spark, output), lambda batch_df: batch_df)]
    return start(
        deduplicate_stream(alerts, FRAUD.key), outputs, f"{output}/progress", interval
    )


def replay_deployment(
    requests: DataFrame,
    store: Store,
    cutover: datetime,
    output: str,
    task: Task = FLOWER,
) -> DataFrame:
    """Replay logged requests through the stream, promoting staging to production at `cutover`.

    The stream scores requests received before the cutover and stops. The production alias is then
    updated and the stream resumes with the remaining requests. Returns responses from both phases.
    """
    input_dir = f"{output}/inbox"

    def serve(df: DataFrame) -> None:
        df.write.mode("append").parquet(input_dir)
        start_request_scoring(
            input_dir, store, task.address(), output, task=task
        ).awaitTermination()

    staging_model = load_model(store, task.address(STAGING))
    is_before_cutover = col("received_at") < timestamp_ntz_literal(cutover)
    serve(requests.filter(is_before_cutover))
    set_alias(store, task.model_name, PRODUCTION, staging_model.version)
    serve(requests.filter(~is_before_cutover))
    return responses_table(store.spark, output).read()
