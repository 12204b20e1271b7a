"""Tests for threshold selection with multiple precision targets in a single call."""

from coppice.operators.curves import recall_at_precision
from tests.support import get_executed_plan, create_df, collect_sorted_tuples

SCORES_SCHEMA = "run string, actual int, score double"
ROWS = [("a", actual, 9 - i) for i, actual in enumerate([0, 1, 1, 0, 0, 1, 0])] + [
    ("b", 0, 1)
]


def test_thresholds_are_not_sorted_per_precision_target(spark):
    result_df = recall_at_precision(
        create_df(spark, SCORES_SCHEMA, ROWS), ["run"], [40, 60, 60, 90]
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", 40, 4.0, 0.5, 1.0),
        ("a", 60, 7.0, 2 / 3, 2 / 3),
        ("a", 90, None, None, 0.0),
    ]
    plan = get_executed_plan(result_df)
    assert plan.index("Generate") < plan.index("Aggregate")


def test_ungrouped_input_without_positives_returns_no_rows(spark):
    assert recall_at_precision(create_df(spark, SCORES_SCHEMA, ROWS[-1:])).isEmpty()
