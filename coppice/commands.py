"""Job entry points. Each takes a SparkSession and paths, and is exposed as a CLI subcommand."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coppice.catalog import QUERIES
from coppice.errors import InputError
from coppice.operators import csv_tables
from coppice.operators.pins import compare_with_pins
from coppice.plans import (
    any_table,
    flowers,
    fraud,
    imbalance,
    releases,
    serving,
    sweeps,
    tracking,
)
from coppice.plans.files import load_csv_files, pin_files
from coppice.plans.review import review_production
from coppice.plans.tracked_sweeps import train_and_release
from coppice.sources import schemas
from coppice.sources.data_folders import open_data_folder
from coppice.sources.frames import read_parquet
from coppice.sources.inputs import Records, read_any_table, read_input
from coppice.sources.store import Store
from coppice.sources.tables import Table
from coppice.streaming import loading, monitoring
from coppice.streaming.serving import start_fraud_alerts, start_request_scoring
from coppice.tasks import FLOWER, FRAUD, PRODUCTION, Task


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query over a data folder, and write its result if an output is given."""
    if name not in QUERIES:
        raise InputError(
            f"there is no query {name!r}; choose one of {', '.join(QUERIES)}"
        )
    result_df = QUERIES[name](spark, data)
    return Table(spark, output).replace(result_df).read() if output else result_df


def load_csv(
    spark: SparkSession, task: Task, files: str, output: str, prefix: str = ""
) -> DataFrame:
    """Load CSV files into a typed table and quarantine malformed input."""
    return load_csv_files(open_data_folder(spark, files), task, output, prefix)


def infer_schemas(spark: SparkSession, files: str, prefix: str = "") -> DataFrame:
    """Infer the column types of each CSV file."""
    return csv_tables.infer_schemas(open_data_folder(spark, files).csv_lines(prefix))


def pin(spark: SparkSession, files: str, pins: str) -> DataFrame:
    """Record the checksum and size of every new or changed file."""
    return pin_files(open_data_folder(spark, files), _get_pins_table(spark, pins))


def verify_pins(spark: SparkSession, files: str, pins: str) -> DataFrame:
    """List the files that are changed, missing or new."""
    manifest_df = open_data_folder(spark, files).manifest()
    status_df = compare_with_pins(manifest_df, _get_pins_table(spark, pins).read())
    return status_df.filter("status <> 'ok'").select("path", "status")


def fraud_report(spark: SparkSession, table: str) -> DataFrame:
    """Evaluate a small random forest's fraud detection on held-out transactions."""
    return fraud.detection_report(read_input(spark, table, FRAUD))


def fraud_compare(
    spark: SparkSession, table: str, output: str, rows: str | None = None
) -> tuple:
    """Train and save the five fraud models, evaluate the best and use it to score new rows."""
    new_rows = _load_rows_to_score(spark, rows) if rows else None
    return fraud.train_and_compare(read_input(spark, table, FRAUD), output, new_rows)


def fraud_release(
    spark: SparkSession, table: str, store: str, release: str, rows: str | None = None
) -> tuple:
    """Log the five fraud models as runs, evaluate and release the best, and score new rows."""
    new_rows = _load_rows_to_score(spark, rows) if rows else None
    outputs = fraud.train_and_release(
        read_input(spark, table, FRAUD), Store(spark, store), release, new_rows
    )
    columns = (
        "run_name",
        "run_id",
        "accuracy",
        "roc_auc",
        "is_best",
        "production_version",
    )
    return outputs._replace(results=outputs.results.select(*columns))


def fraud_derive(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Train a fraud model with derived night-flag and log-distance features, and score all rows."""
    return fraud.train_with_derived_features(read_input(spark, table, FRAUD), output)


def fraud_oversample(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write feature vectors for labelled transactions, balanced by synthetic oversampling."""
    return imbalance.oversample(read_input(spark, table, FRAUD), output)


def fraud_remedies(spark: SparkSession, table: str) -> DataFrame:
    """Compare class weighting, synthetic oversampling and threshold tuning on one test set."""
    return imbalance.compare_strategies(read_input(spark, table, FRAUD))


def fraud_train_and_score(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Train on all labelled transactions and score the unlabelled ones."""
    return fraud.train_and_score(read_input(spark, table, FRAUD), output)


def flower_compare(spark: SparkSession, table: str, output: str) -> tuple:
    """Train and save the four flower models, and preview the best model's predictions."""
    return flowers.train_and_compare(read_input(spark, table, FLOWER), output)


def flower_train_pinned(
    spark: SparkSession, files: str, pins: str, output: str, prefix: str = ""
) -> DataFrame:
    """Train on the flower CSV files that match their pinned checksums."""
    folder = open_data_folder(spark, files)
    pins_df = _get_pins_table(spark, pins).read()
    return flowers.train_from_pinned_files(folder, pins_df, output, prefix)


def train_table(
    spark: SparkSession, table: str, label: str, output: str, ids: str = ""
) -> tuple:
    """Compare four random forests on any labelled table's numeric columns, and save the best."""
    id_columns = ids.split(",") if ids else []
    return any_table.train_and_compare(
        read_any_table(spark, table), label, id_columns, output
    )


def cross_validate(
    spark: SparkSession, task: Task, table: str, output: str
) -> DataFrame:
    """Select and save a task's best random forest using five-fold cross-validation."""
    return sweeps.cross_validate(read_input(spark, table, task), task, output)


def train_release(
    spark: SparkSession, task: Task, table: str, store: str, release: str
) -> DataFrame:
    """Train a task's forests as logged runs, register the best and make it production."""
    results = train_and_release(
        read_input(spark, table, task), task, Store(spark, store), release
    )
    return results.select(
        "run_name", "run_id", "status", "accuracy", "is_best", "production_version"
    )


def review(
    spark: SparkSession, task: Task, table: str, store: str, release: str
) -> DataFrame:
    """Evaluate the production model, rank runs, promote the runner-up and roll back to the best."""
    input_df = read_input(spark, table, task)
    return review_production(input_df, Store.existing(spark, store), release, task)


def log_calls(spark: SparkSession, calls: str, store: str) -> tuple:
    """Apply tracking calls to a store: experiments and runs first, then new model versions."""
    target = Store(spark, store)
    calls_df = read_parquet(spark, calls)
    return tracking.log_runs(target, calls_df), releases.register_versions(
        target, calls_df
    )


def promote(
    spark: SparkSession,
    store: str,
    release: str,
    model_name: str | None = None,
    place: int = 1,
    metric: str = "accuracy",
    alias: str = PRODUCTION,
) -> DataFrame:
    """Register the run at a given rank (default: best) and set the alias, for one or all models."""
    target = Store.existing(spark, store)
    runs_df = releases.releasable_runs(target, model_name)
    return releases.promote(target, runs_df, release, place, metric, alias)


def roll_back(
    spark: SparkSession,
    store: str,
    model_name: str | None = None,
    metric: str = "accuracy",
    alias: str = PRODUCTION,
) -> DataFrame:
    """Point the alias at the best run's version, for one or all models."""
    target = Store.existing(spark, store)
    return releases.roll_back(
        target, releases.releasable_runs(target, model_name), metric, alias
    )


def set_alias(
    spark: SparkSession, store: str, model_name: str, alias: str, version: int
) -> None:
    """Point an alias at a registered version."""
    releases.set_alias(Store.existing(spark, store), model_name, alias, version)


def import_registry(spark: SparkSession, store: str, new_store: str) -> DataFrame:
    """Copy versions and aliases into an empty store, renumbering versions from 1."""
    return releases.import_registry(
        Store.existing(spark, store), Store(spark, new_store)
    )


def score_requests(
    spark: SparkSession,
    requests: str,
    store: str,
    output: str,
    address: str = FLOWER.address(),
) -> DataFrame:
    """Score a table of JSON requests and quarantine the invalid ones."""
    return serving.score_requests(
        read_parquet(spark, requests), Store(spark, store), address, output
    )


def score_transactions(
    spark: SparkSession,
    rows: str,
    store: str,
    output: str,
    address: str = FRAUD.address(),
) -> DataFrame:
    """Score raw transactions with a stored model."""
    return serving.score_transactions(
        _load_rows_to_score(spark, rows), Store(spark, store), address, output
    )


def stream_requests(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    address: str = FLOWER.address(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of JSON requests."""
    return start_request_scoring(source, Store(spark, store), address, output, interval)


def stream_alerts(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    address: str = FRAUD.address(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of transactions and emit one alert per predicted fraud."""
    return start_fraud_alerts(source, Store(spark, store), address, output, interval)


def stream_files(
    spark: SparkSession,
    task: Task,
    files: str,
    output: str,
    prefix: str = "",
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each CSV file exactly once as it arrives, and record it in an ingestion log."""
    return loading.start_file_loading(spark, files, task, output, prefix, interval)


def stream_runs(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of run states from a stream of tracking calls."""
    return monitoring.start_run_tracking(spark, source, output, interval)


def stream_aliases(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of current aliases from a stream of alias events."""
    return monitoring.start_alias_tracking(
        Store.existing(spark, store), source, output, interval
    )


def stream_accuracy(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily accuracy per run from a stream of logged predictions."""
    return monitoring.start_daily_accuracy(spark, source, output, interval)


def _get_pins_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path.rstrip("/").removesuffix(".parquet"), schemas.FILE_PINS)


def _load_rows_to_score(spark: SparkSession, rows: str) -> DataFrame | Records:
    if not rows.lstrip().startswith("["):
        return read_input(spark, rows, FRAUD, labelled=False)
    try:
        return json.loads(rows)
    except json.JSONDecodeError as error:
        raise InputError(f"the rows to score are not valid JSON: {error}") from error
