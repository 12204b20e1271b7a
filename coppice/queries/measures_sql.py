"""Reference SQL for the queries that compute per-run metrics from the prediction log."""

_CLASSES_CTE = """
used AS (SELECT * FROM prediction_log WHERE is_test AND actual IS NOT NULL),
classes AS (SELECT run_id, actual AS class_index FROM used UNION SELECT run_id, predicted FROM used)
"""

_REPORT_CTE = f"""{_CLASSES_CTE},
counted AS (
    SELECT
        run_id, class_index,
        count(*) FILTER (actual = class_index) AS support,
        count(*) FILTER (actual = class_index AND predicted = class_index) AS tp,
        coalesce(tp / nullif(count(*) FILTER (predicted = class_index), 0), 0) AS precision,
        coalesce(tp / nullif(support, 0), 0) AS recall
    FROM classes JOIN used USING (run_id) GROUP BY run_id, class_index
),
report AS (
    SELECT
        run_id, class_index, precision, recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM counted
)"""

_CURVE_POINTS_CTE = """
used AS (SELECT * FROM prediction_log WHERE is_test AND actual IN (0, 1) AND isfinite(score)),
points AS (
    SELECT
        run_id, score AS threshold,
        count(*) FILTER (actual = 1) AS tied_positives,
        count(*) FILTER (actual = 0) AS tied_negatives,
        (sum(tied_positives) OVER descending)::BIGINT AS tp,
        (sum(tied_negatives) OVER descending)::BIGINT AS fp,
        (sum(tied_positives) OVER (PARTITION BY run_id))::BIGINT AS n_positive,
        (sum(tied_negatives) OVER (PARTITION BY run_id))::BIGINT AS n_negative
    FROM used GROUP BY run_id, score
    WINDOW descending AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
areas AS (
    SELECT
        run_id, n_positive, n_negative,
        sum(tied_positives * (n_negative - fp + tied_negatives / 2))
            / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM points GROUP BY run_id, n_positive, n_negative
)"""

TRAIN_TEST_ACCURACY = """
SELECT
    run_id, count(*) FILTER (is_test) AS n_test, count(*) FILTER (NOT is_test) AS n_train,
    avg((actual = predicted)::INT) FILTER (is_test) AS accuracy,
    avg((actual = predicted)::INT) FILTER (NOT is_test) AS train_acc,
    train_acc - accuracy AS gap
FROM prediction_log WHERE actual IS NOT NULL GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
WITH {_CLASSES_CTE},
cells AS (
    SELECT run_id, truth.class_index AS actual, guess.class_index AS predicted
    FROM classes AS truth JOIN classes AS guess USING (run_id)
)
SELECT run_id, actual, predicted, count(is_test) AS n_rows
FROM cells LEFT JOIN used USING (run_id, actual, predicted) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"WITH {_REPORT_CTE} SELECT * FROM report"

REPORT_AVERAGES = f"""
WITH {_REPORT_CTE}
SELECT
    run_id, 'macro avg' AS average, avg(precision) AS precision, avg(recall) AS recall,
    avg(f1) AS f1, sum(support)::BIGINT AS support
FROM report GROUP BY run_id
UNION ALL
SELECT
    run_id, 'weighted avg', sum(precision * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM report GROUP BY run_id
"""

ROC_AUC = f"WITH {_CURVE_POINTS_CTE} SELECT * FROM areas"

ROC_CURVE = f"""
WITH {_CURVE_POINTS_CTE}, curves AS (SELECT * FROM points WHERE n_positive > 0 AND n_negative > 0)
SELECT
    run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point,
    threshold, tp, fp, tp / n_positive AS tpr, fp / n_negative AS fpr
FROM curves
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0, 0, 0 FROM curves
"""

PR_AUC = f"""
WITH {_CURVE_POINTS_CTE}
SELECT run_id, count(*) AS n_rows, n_positive, avg(tp / (tp + fp)) FILTER (actual = 1) AS pr_auc
FROM (SELECT *, score AS threshold FROM used) JOIN points USING (run_id, threshold)
GROUP BY run_id, n_positive
"""

BEST_F1_THRESHOLDS = f"""
WITH {_CURVE_POINTS_CTE},
defaults AS (
    SELECT
        run_id,
        2 * count(*) FILTER (actual = 1 AND score > 0.5)
            / (count(*) FILTER (actual = 1) + count(*) FILTER (score > 0.5)) AS default_f1
    FROM used GROUP BY run_id
)
SELECT
    run_id, threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1, default_f1
FROM points JOIN defaults USING (run_id) WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
"""

RECALL_AT_PRECISION = f"""
WITH {_CURVE_POINTS_CTE},
demands AS (
    SELECT run_id, unnest([80, 90, 95]) AS min_precision_pct FROM areas WHERE n_positive > 0
)
SELECT
    demands.run_id, min_precision_pct, threshold, tp / (tp + fp) AS precision,
    coalesce(tp / n_positive, 0) AS recall
FROM demands LEFT JOIN points
    ON points.run_id = demands.run_id AND 100 * tp >= min_precision_pct * (tp + fp)
QUALIFY row_number() OVER (
    PARTITION BY demands.run_id, min_precision_pct ORDER BY tp DESC, threshold DESC
) = 1
"""

BEST_RUNS_BY_METRIC = f"""
WITH {_CURVE_POINTS_CTE},
measured AS (
    SELECT
        run_id, roc_auc,
        count(*) FILTER (actual = predicted) / count(*) AS accuracy,
        count(*) FILTER (actual = 1 AND predicted = 1) / n_positive AS recall,
        2 * count(*) FILTER (actual = 1 AND predicted = 1)
            / (n_positive + count(*) FILTER (predicted = 1)) AS f1
    FROM used JOIN areas USING (run_id) WHERE roc_auc IS NOT NULL
    GROUP BY run_id, roc_auc, n_positive
)
SELECT experiment_id, metric, run_id, metric_value, count(*) OVER contest AS n_runs
FROM (UNPIVOT measured ON accuracy, recall, f1, roc_auc INTO NAME metric VALUE metric_value)
JOIN training_runs USING (run_id)
WINDOW contest AS (PARTITION BY experiment_id, metric)
QUALIFY row_number() OVER (contest ORDER BY metric_value DESC, start_time, run_id) = 1
"""

LATE_OUTCOMES = """
SELECT run_id, txn_id, predicted, CASE WHEN is_fraud IN (0, 1) THEN is_fraud END AS label, CASE
    WHEN card_id IS NULL THEN 'unknown_transaction'
    WHEN label IS NULL THEN 'pending'
    WHEN label = predicted THEN 'correct'
    ELSE 'wrong'
END AS outcome
FROM prediction_log LEFT JOIN (SELECT DISTINCT * FROM card_transactions) USING (txn_id)
WHERE actual IS NULL AND txn_id IS NOT NULL
"""
