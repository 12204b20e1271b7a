"""Tests for store state after tracking and release jobs, including interruptions and reruns."""

from dataclasses import replace
from pathlib import Path

import pytest
from coppice.operators.registry import get_current_aliases
from coppice.operators.runs import find_experiment
from coppice.plans.review import review_production
from coppice.queries import runs, runs_sql
from coppice.queries.shared_sql import RUNS_CTE
from coppice.sources import schemas
from coppice.sources.frames import read_table
from coppice.sources.store import Store
from coppice.sources.tables import Table
from coppice.tasks import FLOWER, ForestParams
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    create_df,
    run_sql,
    collect_sorted_tuples,
)

QUICK_TASK = replace(FLOWER, candidates=(ForestParams(1, 1), ForestParams(5, 3)))


def entries(**values):
    return [{"key": key, "value": value} for key, value in values.items()]


def aliases(store):
    aliases_df = get_current_aliases(
        store.alias_events.read(), store.model_versions.read()
    )
    return collect_sorted_tuples(aliases_df, "model_name", "alias", "version")


def create_tracking_calls_df(spark, *rows, first_id=0):
    calls = [
        (call_id, timestamp_at(call_id), *row)
        for call_id, row in enumerate(rows, first_id)
    ]
    return create_df(spark, schemas.TRACKING_CALLS, calls)


@pytest.fixture
def store(spark, folder):
    """Store with five runs of one model: "c" is best, "b" the earliest of three tied for second."""
    store = Store(spark, folder)
    store.experiments.append(
        create_df(spark, schemas.EXPERIMENTS, [(1, "trial", "m", timestamp_at(0))])
    )
    accuracies = dict(zip("abcde", (0.7833, 0.8, 0.8167, 0.8, 0.8)))
    rows = [
        (
            run_id,
            1,
            None,
            "FINISHED",
            timestamp_at(ord(run_id)),
            None,
            entries(accuracy=accuracy),
            f"p/{run_id}",
        )
        for run_id, accuracy in accuracies.items()
    ]
    store.training_runs.append(create_df(spark, schemas.TRAINING_RUNS, rows))
    return store


def test_orphaned_experiment_id_is_not_reused(spark, folder):
    run_df = create_df(
        spark, schemas.TRAINING_RUNS, [("a", 7, None, "FINISHED", timestamp_at(0))]
    )
    run_df.write.parquet(f"{folder}/training_runs.parquet")
    create_tracking_calls_df(spark, ("start", "b", "fresh")).write.parquet(
        f"{folder}/tracking_calls.parquet"
    )
    assert collect_sorted_tuples(
        runs.ensure_experiments(spark, folder), "name", "experiment_id"
    ) == [("fresh", 8)]


@pytest.mark.usefixtures("as_if_large")
def test_new_experiments_get_unused_ids(spark, odd):
    result_df = runs.ensure_experiments(spark, odd)
    assert_matches_sql(
        result_df.drop("experiment_id"), runs_sql.ENSURED_EXPERIMENTS, odd
    )
    ids_by_name = dict(collect_sorted_tuples(result_df, "name", "experiment_id"))
    assert len(set(ids_by_name.values())) == len(ids_by_name)
    assert (
        set(run_sql("SELECT name, experiment_id FROM experiments", odd)[1])
        < ids_by_name.items()
    )


@pytest.mark.parametrize("name", ["small", "odd"])
def test_report_lines_match_python_formatting(spark, request, name):
    data_folder = request.getfixturevalue(name)
    sql = f"""
        WITH {RUNS_CTE}
        SELECT run_id, run_name, accuracy, if(isfinite(train_acc), train_acc, NULL), model_path
        FROM measured_runs
    """
    expected = []
    for run_id, run_name, accuracy, train_acc, path in run_sql(sql, data_folder)[1]:
        train_acc_text = "-" if train_acc is None else f"{train_acc:.4f}"
        cells = [
            (run_name or "").ljust(30),
            f"{accuracy:.4f}".rjust(9),
            train_acc_text.rjust(10),
        ]
        expected.append(
            (run_id, f"  {' '.join(cells)}  {path or ''}", f"{accuracy:.1%}")
        )
    assert collect_sorted_tuples(runs.format_results(spark, data_folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("n_runs, status", [(1, "too_few_runs"), (2, "not_registered")])
def test_review_reports_status_when_rollback_is_not_possible(
    spark, tiny, store, n_runs, status
):
    Store(spark, tiny).copy_to(
        store.root, "model_versions", "alias_events", "saved_models"
    )
    store.training_runs.replace(store.training_runs.read().limit(n_runs))
    samples_df = read_table(spark, tiny, "flower_samples")
    outcome = review_production(
        samples_df, store, "drill", replace(FLOWER, experiment="trial")
    ).first()

    assert (outcome.n_runs, outcome.status) == (n_runs, status)
    assert (outcome.new_version is None) == (n_runs == 1)
    assert outcome.version_after == (outcome.new_version or outcome.version_before)
    assert (FLOWER.model_name, "production", outcome.version_after) in aliases(store)
