"""Reference SQL for the final output of the streaming queries."""

from coppice.queries.files_sql import build_csv_load_ctes
from coppice.queries.shared_sql import (
    ALIASES_CTE,
    CALLS_CTE,
    SCORED_REQUESTS_CTE,
    SCORED_TRANSACTIONS_CTE,
)
from coppice.tasks import FRAUD

RESPONSES = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, alias IS NOT NULL AS accepted, model_version, prediction, class_name, probability
FROM bodies LEFT JOIN (SELECT * FROM scored WHERE alias = 'production') USING (request_id)
"""

RESPONSES_AROUND_DEPLOYMENT = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, model_version, prediction, probability
FROM scored JOIN (SELECT DISTINCT request_id, received_at FROM predict_requests) USING (request_id)
WHERE alias = if(received_at < TIMESTAMP '2025-04-01', 'production', 'staging')
"""

FRAUD_ALERTS = f"""
WITH RECURSIVE {SCORED_TRANSACTIONS_CTE}
SELECT txn_id, card_id, occurred_at, model_version, fraud_probability
FROM scored WHERE prediction = 1
"""

FILE_LEDGER = f"""
WITH {build_csv_load_ctes(FRAUD)}
SELECT
    path, path IN (SELECT path FROM loadable) AS loadable, greatest(len(lines) - 1, 0) AS n_lines,
    (SELECT count(*) FROM loaded WHERE loaded.path = files.path) AS n_loaded,
    (SELECT count(*) FROM loaded WHERE loaded.path = files.path AND is_fraud = 1) AS n_fraud
FROM files WHERE starts_with(path, 'transactions/')
"""

RUN_STATES = f"""
WITH {CALLS_CTE}
SELECT
    run_id, count(*) AS n_calls,
    first(name ORDER BY turn) FILTER (kind = 'start') AS experiment_name,
    last(if(kind = 'start', 'RUNNING', text_value) ORDER BY turn) FILTER (kind IN ('start', 'end'))
        AS status,
    last(CASE WHEN isfinite(num_value) THEN num_value END ORDER BY turn)
        FILTER (kind = 'metric' AND name = 'accuracy') AS accuracy,
    last(text_value ORDER BY turn) FILTER (kind = 'model') AS model_path,
    max(called_at) AS last_called_at
FROM calls WHERE run_id IS NOT NULL AND kind IN ('start', 'param', 'metric', 'model', 'end')
GROUP BY run_id
"""

CURRENT_ALIASES = f"""
WITH {ALIASES_CTE} SELECT model_name, alias, event_id, version, set_at, run_id FROM aliases
"""

DAILY_ACCURACY = """
SELECT
    run_id, scored_at::DATE AS scored_on, count(*) AS n_predictions, count(actual) AS n_labelled,
    count(*) FILTER (actual = predicted) AS n_correct, n_correct / nullif(n_labelled, 0) AS accuracy
FROM prediction_log WHERE is_test GROUP BY run_id, scored_on
"""
