"""Streaming tables of runs, aliases and accuracy. Each micro-batch upserts only changed rows.

Late data is never dropped, so there are no watermarks. The state consists of counts, minima and
maxima, which do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from coppice.operators import metrics, tracking
from coppice.operators.registry import ALIAS_KEY, VERSION_KEY, get_current_aliases
from coppice.sources import schemas
from coppice.sources.store import Store
from coppice.sources.tables import Table
from coppice.streaming.runner import deduplicate_stream, parquet_stream, start

_RUN_STATES_SCHEMA = """
    run_id string, n_calls bigint, experiment_name string, status string, accuracy double,
    model_path string, last_called_at timestamp_ntz
"""
_ALIASES_SCHEMA = """
    model_name string, alias string, event_id bigint, version bigint, set_at timestamp_ntz,
    run_id string
"""
_DAILY_ACCURACY_SCHEMA = """
    run_id string, scored_on date, n_predictions bigint, n_labelled bigint, n_correct bigint,
    accuracy double
"""


def run_states_table(spark: SparkSession, output: str) -> Table:
    """Return the run state table, with one row per run that has at least one tracking call."""
    return Table(spark, f"{output}/run_states", _RUN_STATES_SCHEMA, ["run_id"])


def aliases_table(spark: SparkSession, output: str) -> Table:
    """Return the aliases table, with one row per model name and alias."""
    return Table(spark, f"{output}/aliases", _ALIASES_SCHEMA, ALIAS_KEY)


def daily_accuracy_table(spark: SparkSession, output: str) -> Table:
    """Return the daily accuracy table, with one row per run and day."""
    return Table(
        spark,
        f"{output}/daily_accuracy",
        _DAILY_ACCURACY_SCHEMA,
        ["run_id", "scored_on"],
    )


def start_run_tracking(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each run's state from tracking calls that may be late, duplicated or unordered."""
    calls_df = parquet_stream(spark, source, schemas.TRACKING_CALLS).filter(
        tracking.is_run_call()
    )
    states_df = tracking.run_states(deduplicate_stream(calls_df, "call_id"))
    outputs = [(run_states_table(spark, output), lambda batch_df: batch_df)]
    return start(states_df, outputs, f"{output}/progress", interval)


def start_daily_accuracy(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track each run's daily test accuracy to show when a rollback is needed."""
    predictions_df = parquet_stream(spark, source, schemas.PREDICTION_LOG).filter(
        "is_test"
    )
    accuracy_df = metrics.daily_accuracy(predictions_df, ["run_id"])
    outputs = [(daily_accuracy_table(spark, output), lambda batch_df: batch_df)]
    return start(accuracy_df, outputs, f"{output}/progress", interval)


def start_alias_tracking(
    store: Store, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track the current aliases, routing events for unknown versions to `<output>/quarantine`.

    The registry is reloaded for each batch, so versions are visible as soon as they are registered.
    The aliases table itself serves as the streaming state.
    """
    aliases = aliases_table(store.spark, output)
    quarantine = Table(
        store.spark, f"{output}/quarantine", schemas.ALIAS_EVENTS, ["event_id"]
    )

    def get_rejected_events(events_df: DataFrame) -> DataFrame:
        return events_df.join(store.model_versions.read(), VERSION_KEY, "left_anti")

    def get_alias_updates(events_df: DataFrame) -> DataFrame:
        existing_df = aliases.read()
        ordering_key = struct("set_at", "event_id")
        return (
            get_current_aliases(events_df, store.model_versions.read())
            .join(
                existing_df.select(*ALIAS_KEY, ordering_key.alias("stored_turn")),
                ALIAS_KEY,
                "left",
            )
            .filter(col("stored_turn").isNull() | (ordering_key > col("stored_turn")))
            .select(*existing_df.columns)
        )

    events_df = parquet_stream(store.spark, source, schemas.ALIAS_EVENTS)
    outputs = [(quarantine, get_rejected_events), (aliases, get_alias_updates)]
    return start(
        events_df,
        outputs,
        f"{output}/progress",
        interval,
        lambda batch_df: batch_df.distinct(),
    )
