"""Tests for training with features inferred from a table's columns. All tables are synthetic."""

import math
from pathlib import Path

import pytest
from coppice.errors import InputError
from coppice.plans import any_table
from coppice.queries import training
from coppice.sources.tables import Table
from coppice.tasks import FLOWER, FRAUD, ForestParams
from tests.support import timestamp_at, create_df, run_sql, collect_sorted_tuples

SCHEMA = """
    id bigint, note string, `width (cm.)` double, flag boolean, seen timestamp_ntz, added int,
    kind string
"""


@pytest.fixture
def one_small_forest(monkeypatch):
    monkeypatch.setattr(any_table, "SHALLOW_FORESTS", (ForestParams(15, 2),))


@pytest.fixture
def table(spark):
    rows = [
        (n, None, n % 7, None, timestamp_at(n), n % 2 * 10, ("oak", "ash")[n % 2])
        for n in range(50)
    ]
    rows += [
        (50, "a", math.inf, True, timestamp_at(0), 1, "oak"),
        (51, "b", 1, True, timestamp_at(0), 1, None),
    ]
    return create_df(spark, SCHEMA, rows + rows[-5:])


@pytest.mark.usefixtures("one_small_forest")
def test_infers_numeric_features_excluding_label_and_ids(table, folder):
    results_df, scores_df = any_table.train_and_compare(table, "kind", ["id"], folder)
    actual = collect_sorted_tuples(
        results_df, "features", "n_dropped", "n_train", "n_test", "accuracy"
    )

    assert actual == [(["width (cm.)", "added"], 2, 40, 10, 1.0)]
    assert collect_sorted_tuples(
        scores_df.filter("id < 2"), "id", "predicted_class"
    ) == [(0, "oak"), (1, "ash")]


def test_missing_label_features_or_valid_rows_raises_before_writing(table, folder):
    for invalid_df in (
        table.drop("kind"),
        table.select("id", "kind"),
        table.filter("id >= 50"),
    ):
        with pytest.raises(InputError):
            any_table.train_and_compare(invalid_df, "kind", ["id"], folder)
    assert not any(Path(folder).iterdir())


def test_train_inferred_columns_trains_on_both_tables(spark, tiny):
    rows = training.train_inferred_columns(spark, tiny).collect()
    best_by_table = {row.table_name: row for row in rows if row.is_best}
    assert len(rows) == 8
    for name, task in (("flower_samples", FLOWER), ("card_transactions", FRAUD)):
        ((n_rows,),) = run_sql(
            f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})", tiny
        )[1]
        assert best_by_table[name].features == list(task.numeric)
        assert (
            best_by_table[name].n_dropped
            + best_by_table[name].n_train
            + best_by_table[name].n_test
            == n_rows
        )
        assert best_by_table[name].accuracy >= 0.8
