"""Test that streaming jobs recover from mid-batch failures and handle late and duplicate rows."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coppice.errors import ModelLoadError
from coppice.operators.cleaning import select_labelled_rows
from coppice.operators.training import TrainingSet
from coppice.queries import files_sql, scoring_sql, streams_sql
from coppice.sources.artifacts import save_classifier
from coppice.sources.frames import read_table
from coppice.sources.store import Store
from coppice.sources.tables import Table
from coppice.streaming import loading, monitoring, runner, serving
from coppice.tasks import FLOWER, FRAUD, ForestParams
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_sql,
    stop_before_writing,
    collect_sorted_tuples,
)


class Job(NamedTuple):
    start: Callable
    table: Callable
    sql: str
    side_table: tuple[str, str, str] | None = None


JOBS = {
    "responses": Job(
        lambda store, source, output_dir: serving.start_request_scoring(
            source, store, FLOWER.address(), output_dir
        ),
        serving.responses_table,
        streams_sql.RESPONSES,
        (
            "quarantine",
            "request_id",
            f"FROM ({scoring_sql.REQUEST_ERRORS}) WHERE NOT is_valid",
        ),
    ),
    "alerts": Job(
        lambda store, source, output_dir: serving.start_fraud_alerts(
            source, store, FRAUD.address(), output_dir
        ),
        serving.alerts_table,
        streams_sql.FRAUD_ALERTS,
    ),
    "ledger": Job(
        lambda store, source, output_dir: loading.start_file_loading(
            store.spark, source, FRAUD, output_dir, "tra"
        ),
        loading.ledger_table,
        streams_sql.FILE_LEDGER,
        ("rows", "path", f"FROM ({files_sql.TRANSACTION_FILE_ROWS})"),
    ),
    "run_states": Job(
        lambda store, source, output_dir: monitoring.start_run_tracking(
            store.spark, source, output_dir
        ),
        monitoring.run_states_table,
        streams_sql.RUN_STATES,
    ),
    "aliases": Job(
        monitoring.start_alias_tracking,
        monitoring.aliases_table,
        streams_sql.CURRENT_ALIASES,
        (
            "quarantine",
            "event_id",
            "FROM alias_events ANTI JOIN model_versions USING (model_name, version) GROUP BY 1",
        ),
    ),
    "daily_accuracy": Job(
        lambda store, source, output_dir: monitoring.start_daily_accuracy(
            store.spark, source, output_dir
        ),
        monitoring.daily_accuracy_table,
        streams_sql.DAILY_ACCURACY,
    ),
}

SOURCES = {
    "responses": "predict_requests",
    "alerts": "card_transactions",
    "ledger": "data_files",
    "run_states": "tracking_calls",
    "aliases": "alias_events",
    "daily_accuracy": "prediction_log",
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, odd, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    job = JOBS[name]
    input_dir = tmp_path / "inbox.parquet"
    output_dir = str(tmp_path / "output")
    source_table = pq.read_table(f"{odd}/{SOURCES[name]}.parquet")
    input_dir.mkdir()

    def write_chunk_and_run(chunk_index):
        path = input_dir / f"{chunk_index}.parquet"
        pq.write_table(
            source_table.take(list(range(chunk_index, len(source_table), 3))), path
        )
        # Backdate each file a month before the previous one to simulate copies that preserve mtime.
        os.utime(path, (0, 1_700_000_000 - chunk_index * 30 * 86_400))
        job.start(Store(spark, odd), str(input_dir), output_dir).awaitTermination()

    write_chunk_and_run(0)
    with stop_before_writing(name), pytest.raises(StreamingQueryException):
        write_chunk_and_run(1)
    write_chunk_and_run(2)

    assert_same_rows(
        job.table(spark, output_dir).read().collect(), run_sql(job.sql, odd)[1]
    )
    if job.side_table:
        side_table_name, column, from_clause = job.side_table
        written_rows = (
            Table(spark, f"{output_dir}/{side_table_name}")
            .read()
            .select(column)
            .collect()
        )
        assert_same_rows(
            written_rows, run_sql(f"SELECT {column} {from_clause}", odd)[1]
        )


def test_batch_replay_after_write_is_idempotent(spark, odd, folder, monkeypatch):
    job = JOBS["daily_accuracy"]
    source = f"{odd}/prediction_log.parquet"
    monkeypatch.setattr(runner, "MAX_BYTES_PER_BATCH", 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_upsert = Table.upsert
        patch.setattr(Table, "upsert", lambda *args: original_upsert(*args) and 1 / 0)
        job.start(Store(spark, odd), source, folder).awaitTermination()
    assert job.table(spark, folder).has("batch-0")

    job.start(Store(spark, odd), source, folder).awaitTermination()
    assert job.table(spark, folder).has("batch-2")
    assert_same_rows(
        job.table(spark, folder).read().collect(), run_sql(job.sql, odd)[1]
    )
    assert any(Path(folder, "progress", "state").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)


def test_newly_trained_model_scores_only_valid_stream_requests(spark, odd, folder):
    train_df = select_labelled_rows(read_table(spark, odd, "flower_samples"), FLOWER)
    model_path = f"{folder}/model"
    source = f"{odd}/predict_requests.parquet"
    save_classifier(
        spark, TrainingSet(train_df, FLOWER).fit_forest(ForestParams(3, 2)), model_path
    )
    serving.start_request_scoring(
        source, Store(spark, folder), model_path, folder
    ).awaitTermination()

    responses = serving.responses_table(spark, folder).read().collect()
    expected = run_sql(
        f"SELECT request_id, is_valid FROM ({scoring_sql.REQUEST_ERRORS})", odd
    )[1]
    assert_same_rows(
        [(row.request_id, row.prediction is not None) for row in responses], expected
    )


def test_csv_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    header = ",".join(column.heading for column in FLOWER.csv_columns)
    # Synthetic CSV records; the last one is intentionally malformed.
    for month, lines in (
        ("may", "5,3,1,0.2,1"),
        ("june 1+", "6,3,4,1,2\r\n6,wide,4,1,2\r\n"),
    ):
        (input_dir / month).mkdir(parents=True)
        (input_dir / month / "a.csv").write_bytes(f"{header}\n{lines}".encode())
        loading.start_file_loading(
            spark, str(input_dir), FLOWER, output_dir
        ).awaitTermination()

    ledger_rows = collect_sorted_tuples(loading.ledger_table(spark, output_dir).read())
    assert ledger_rows == [
        ("june 1+/a.csv", True, 2, 1, 0),
        ("may/a.csv", True, 1, 1, 1),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{output_dir}/rows").read(), "target"
    ) == [(1,), (2,)]


def test_failed_csv_ingestion_replays_same_files_on_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    header = ",".join(column.heading for column in FLOWER.csv_columns)
    input_dir.mkdir()

    def write_files_and_run(*file_names):
        for file_name in file_names:
            (input_dir / file_name).write_text(f"{header}\n5,3,1,0.2,1")
        loading.start_file_loading(
            spark, str(input_dir), FLOWER, output_dir
        ).awaitTermination()

    with stop_before_writing("ledger"), pytest.raises(StreamingQueryException):
        write_files_and_run("a.csv")
    write_files_and_run("b.csv")
    write_files_and_run()

    for table in (
        loading.ledger_table(spark, output_dir),
        Table(spark, f"{output_dir}/rows"),
    ):
        assert collect_sorted_tuples(table.read(), "path") == [("a.csv",), ("b.csv",)]


@pytest.mark.parametrize("name", ["responses", "alerts"])
def test_scoring_stream_fails_to_start_without_model(spark, odd, folder, name):
    with pytest.raises(ModelLoadError):
        JOBS[name].start(Store(spark, folder), f"{odd}/{SOURCES[name]}.parquet", folder)
    assert not spark.streams.active
