from collections import defaultdict

import numpy as np
import pytest

from coppice.operators import curves, metrics
from coppice.queries import measures
from tests.support import assert_same_rows, create_df, run_sql, collect_sorted_tuples


def scores_by_run(data_folder):
    """Return the (negative, positive) test scores for each run that has both classes."""
    sql = """
        SELECT run_id, list(score) FILTER (actual = 0), list(score) FILTER (actual = 1)
        FROM prediction_log WHERE is_test AND isfinite(score) GROUP BY run_id
    """
    rows = run_sql(sql, data_folder)[1]
    return {
        run_id: (np.array(neg), np.array(pos))
        for run_id, neg, pos in rows
        if neg and pos
    }


@pytest.fixture(params=["small", "odd"])
def data_folder(request):
    return request.getfixturevalue(request.param)


def test_classification_metrics_match_worked_example(spark):
    confusion_counts = {(0, 0): 25, (0, 1): 8, (1, 0): 3, (1, 1): 24}
    pairs = [pair for pair, count in confusion_counts.items() for _ in range(count)]
    predictions_df = create_df(spark, "actual int, predicted int", pairs)
    report_df = metrics.classification_report(predictions_df)

    assert collect_sorted_tuples(metrics.confusion_matrix(predictions_df)) == [
        (*pair, n) for pair, n in confusion_counts.items()
    ]
    assert collect_sorted_tuples(metrics.accuracy(predictions_df)) == [
        (60, 49, 49 / 60)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            report_df, "class_index", "precision", "recall", "f1", "support"
        ),
        [(0, 0.892857, 0.757576, 0.819672, 33), (1, 0.75, 0.888889, 0.813559, 27)],
        tolerance=1e-6,
    )
    assert_same_rows(
        collect_sorted_tuples(metrics.report_averages(report_df)),
        [
            ("macro avg", 0.821429, 0.823232, 0.816616, 60),
            ("weighted avg", 0.828571, 0.816667, 0.816921, 60),
        ],
        tolerance=1e-6,
    )


def test_roc_auc_handles_ties_ranking_and_single_class(spark):
    groups = {
        "constant": [(0, 0.3), (1, 0.3), (1, 0.3)],
        "one class": [(1, 0.1), (1, 0.9)],
        "perfect": [(0, 1e-300), (1, 2e-300)],
        "reversed": [(0, 0.9), (1, 0.1)],
        "signed zeros": [(0, -0.0), (1, 0.0)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    result_df = curves.roc_auc(
        create_df(spark, "name string, actual int, score double", rows), ["name"]
    )
    assert [auc for _, auc in collect_sorted_tuples(result_df, "name", "roc_auc")] == [
        0.5,
        None,
        1.0,
        0.0,
        0.5,
    ]


def test_approx_roc_auc_is_within_error_bound(spark, data_folder):
    run_scores = scores_by_run(data_folder)
    estimates = measures.approx_roc_auc(spark, data_folder).collect()
    assert sorted(row.run_id for row in estimates) == sorted(run_scores)
    for run_id, n_positive, n_negative, estimate, max_error in estimates:
        negatives, positives = run_scores[run_id]
        score_diffs = np.subtract.outer(positives, negatives)
        assert (n_positive, n_negative) == score_diffs.shape
        assert abs(estimate - (np.sign(score_diffs).mean() + 1) / 2) <= max_error + 1e-9
        assert 0 <= max_error <= (np.abs(score_diffs) <= 0.001).mean() + 1e-9


def assert_close_to_exact_roc_curve(points, negatives, positives):
    thresholds = np.unique([*positives, np.inf])
    fpr, tpr = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (negatives, positives)
    )
    assert [fpr_pct for fpr_pct, _ in points] == list(range(0, 101, 2))
    approx_tprs = [approx_tpr for _, approx_tpr in points]
    assert (
        approx_tprs == sorted(approx_tprs)
        and approx_tprs[0] >= 0
        and approx_tprs[-1] == 1
    )
    for fpr_pct, approx_tpr in points:
        lower, upper = (
            tpr[fpr <= fpr_pct / 100 + offset].max(initial=0)
            for offset in (-0.005, 0.005)
        )
        assert lower - 0.005 <= approx_tpr <= upper + 0.005


def test_approx_roc_curves_are_close_to_exact_curves(spark, data_folder):
    run_scores = scores_by_run(data_folder)
    points_by_run = defaultdict(list)
    for run_id, *point in collect_sorted_tuples(
        measures.approx_roc_curve(spark, data_folder)
    ):
        points_by_run[run_id].append(point)
    assert points_by_run.keys() == run_scores.keys()
    for run_id, scores in run_scores.items():
        assert_close_to_exact_roc_curve(points_by_run[run_id], *scores)


def test_approx_roc_curve_is_accurate_when_input_exceeds_sketch_size(spark):
    rng = np.random.default_rng(0)
    negatives = rng.normal(0, 1, 150_000)
    positives = rng.normal(1.5, 0.3, 50_000).round(1)
    rows = [(0, score) for score in negatives] + [(1, score) for score in positives]
    curve_df = curves.approximate_roc_curve(
        create_df(spark, "actual int, score double", rows)
    )
    assert_close_to_exact_roc_curve(
        collect_sorted_tuples(curve_df), negatives, positives
    )
