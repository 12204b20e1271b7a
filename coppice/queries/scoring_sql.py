"""Reference SQL for the queries that validate requests and score with saved models."""

from coppice.queries.shared_sql import (
    ALIASES_CTE,
    FLOWERS_CTE,
    REQUESTS_CTE,
    SCORED_REQUESTS_CTE,
    SCORED_TRANSACTIONS_CTE,
    TRANSACTIONS_CTE,
    build_predictions_cte,
)
from coppice.tasks import FLOWER, FRAUD

_FRAUD_MODELS = "SELECT * FROM saved_models WHERE task = 'fraud'"
_FLOWER_MODELS = "SELECT * FROM saved_models WHERE task = 'flower'"
_HAS_ALIAS_FILTER = " AND run_id IN (SELECT run_id FROM aliases)"

_CONFUSION_COUNTS = """
    count(*) FILTER (is_fraud = 1 AND prediction = 1) AS tp,
    count(*) FILTER (is_fraud = 0 AND prediction = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND prediction = 0) AS fn,
    count(*) FILTER (is_fraud = 0 AND prediction = 0) AS tn"""

_PRECISION_RECALL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall"""

REQUEST_ERRORS = f"""
WITH {REQUESTS_CTE},
checked AS (
    SELECT request_id, list(key) AS given, list(key) FILTER (number IS NOT NULL) AS numeric
    FROM members GROUP BY request_id
),
judged AS (
    SELECT request_id, if(object IS NULL, ['body:malformed'], [
        name || if(list_contains(given, name), ':not_a_number', ':missing')
        FOR name IN {list(FLOWER.numeric)} IF NOT list_contains(coalesce(numeric, []), name)
    ]) AS errors
    FROM bodies LEFT JOIN checked USING (request_id)
)
SELECT request_id, len(errors) = 0 AS is_valid, errors FROM judged
"""

REQUEST_FEATURES = f"""
WITH {REQUESTS_CTE}
SELECT
    request_id, [{", ".join(FLOWER.numeric)}] AS features,
    list_min(features) > 0 AND list_max(features) <= 10 AS in_range
FROM valid_requests
"""

# Excludes `response`, because its number formatting is unspecified.
REQUEST_ANSWERS = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE} SELECT * EXCLUDE (alias) FROM scored WHERE alias = 'production'
"""

TRANSACTION_SCORES = f"""
WITH RECURSIVE {SCORED_TRANSACTIONS_CTE}
SELECT txn_id, model_version, prediction, fraud_probability FROM scored
"""

ALIAS_ACCURACIES = f"""
WITH RECURSIVE {TRANSACTIONS_CTE}, {FLOWERS_CTE}, {ALIASES_CTE},
{build_predictions_cte("on_fraud", FRAUD, "labelled", "txn_id", _FRAUD_MODELS + _HAS_ALIAS_FILTER)},
{build_predictions_cte("on_flowers", FLOWER, "flowers", "sample_id", _FLOWER_MODELS + _HAS_ALIAS_FILTER)},
judged AS (
    SELECT run_id, prediction = is_fraud AS correct FROM on_fraud JOIN labelled ON row_id = txn_id
    UNION ALL
    SELECT run_id, prediction = target FROM on_flowers JOIN flowers ON row_id = sample_id
)
SELECT
    model_name, alias, version, count(correct) AS n_rows, count(*) FILTER (correct) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy
FROM aliases SEMI JOIN saved_models USING (run_id) LEFT JOIN judged USING (run_id)
GROUP BY model_name, alias, version
"""

SAVED_MODEL_REPORTS = f"""
WITH RECURSIVE {TRANSACTIONS_CTE}, {build_predictions_cte("answers", FRAUD, "labelled", "txn_id", _FRAUD_MODELS)},
ranked AS (
    SELECT
        run_id, is_fraud, prediction,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM answers JOIN labelled ON row_id = txn_id
    WINDOW by_score AS (PARTITION BY run_id ORDER BY round(probability[2], 9))
)
SELECT
    run_id, {_CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy, {_PRECISION_RECALL},
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (sum(middle_rank) FILTER (is_fraud = 1) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM ({_FRAUD_MODELS}) LEFT JOIN ranked USING (run_id) GROUP BY run_id
"""

LIVE_VERSION_AGREEMENT = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE},
live AS (SELECT alias, version FROM aliases WHERE model_name = 'iris_classifier'),
pairs AS (
    SELECT
        request_id,
        max(prediction) FILTER (alias = 'production') AS production_prediction,
        max(prediction) FILTER (alias = 'staging') AS staging_prediction
    FROM scored GROUP BY request_id
),
grid AS (
    SELECT (range // 3)::INT AS production_prediction, (range % 3)::INT AS staging_prediction
    FROM range(9)
)
SELECT
    production_prediction, staging_prediction,
    (SELECT version FROM live WHERE alias = 'production') AS production_version,
    (SELECT version FROM live WHERE alias = 'staging') AS staging_version,
    count(request_id) AS n_requests
FROM grid LEFT JOIN pairs USING (production_prediction, staging_prediction)
GROUP BY production_prediction, staging_prediction
"""

MERCHANT_REPORTS = f"""
WITH RECURSIVE {SCORED_TRANSACTIONS_CTE}
SELECT
    merchant_id, count(*) AS n_transactions, count(*) FILTER (prediction = 1) AS n_flagged,
    {_CONFUSION_COUNTS}, {_PRECISION_RECALL}
FROM scored GROUP BY merchant_id
"""
