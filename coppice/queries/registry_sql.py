"""Reference SQL for the model registry queries."""

from coppice.queries.shared_sql import (
    ALIASES_CTE,
    CALLS_CTE,
    FLOWERS_CTE,
    RUNS_CTE,
    build_aliased_models_query,
    build_predictions_cte,
)
from coppice.tasks import FLOWER

_MAX_VERSIONS_CTE = """
highest AS (SELECT model_name, max(version) AS highest FROM model_versions GROUP BY model_name)"""

_PROMOTION_CANDIDATES_CTE = f"""{RUNS_CTE}, {ALIASES_CTE}, {_MAX_VERSIONS_CTE},
production AS (
    SELECT model_name, version AS version_before FROM aliases WHERE alias = 'production'
),
contenders AS (
    SELECT
        model_name, run_id, accuracy, coalesce(highest, 0) + 1 AS new_version,
        row_number() OVER (PARTITION BY model_name ORDER BY accuracy DESC, start_time, run_id)
            AS place
    FROM measured_runs JOIN experiments USING (experiment_id) LEFT JOIN highest USING (model_name)
    WHERE model_name IS NOT NULL
)"""

RESOLVED_ALIASES = f"""
WITH {ALIASES_CTE}
SELECT
    model_name, alias, version, run_id, model_path,
    'models:/' || model_name || '@' || alias AS model_uri
FROM aliases
"""

RESOLVED_ADDRESSES = f"""
WITH {CALLS_CTE}, {ALIASES_CTE},
loads AS (
    SELECT call_id, text_value AS address, CASE
        WHEN regexp_full_match(address, '(?s)models:/.+@[^@]+') THEN 'alias'
        WHEN regexp_full_match(address, 'runs:/[^/]+/model') THEN 'run'
        WHEN coalesce(address, '') = '' OR regexp_matches(address, '^(models|runs):') THEN 'invalid'
        ELSE 'path'
    END AS form
    FROM calls WHERE kind = 'load'
),
found AS (
    SELECT call_id, run_id, model_path, version FROM loads JOIN aliases
        ON model_name = regexp_extract(address, '(?s)^models:/(.+)@', 1)
        AND alias = regexp_extract(address, '[^@]*$')
    WHERE form = 'alias'
    UNION ALL
    SELECT call_id, run_id, model_path, NULL
    FROM loads JOIN training_runs ON run_id = split_part(address, '/', 2)
    WHERE form = 'run' AND model_path IS NOT NULL
    UNION ALL
    SELECT call_id, min(run_id), model_path, NULL
    FROM loads JOIN training_runs ON model_path = address
    WHERE form = 'path' GROUP BY call_id, model_path
)
SELECT call_id, form, run_id, model_path, version FROM loads LEFT JOIN found USING (call_id)
"""

VERSIONS_OF_RUNS = """
SELECT run_id, model_name, max(version) AS version, count(version) AS n_versions
FROM training_runs
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN model_versions USING (model_name, run_id)
GROUP BY run_id, model_name
"""

REGISTERED_VERSIONS = f"""
WITH {CALLS_CTE}, {_MAX_VERSIONS_CTE},
requests AS (
    SELECT call_id, turn, name AS model_name, run_id, CASE
        WHEN coalesce(name, '') = '' THEN 'bad_name'
        WHEN model_path IS NULL THEN 'no_model'
        ELSE 'registered'
    END AS status
    FROM calls LEFT JOIN training_runs USING (run_id) WHERE kind = 'register'
)
SELECT call_id, model_name, run_id, status, CASE WHEN status = 'registered' THEN
    coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name, status ORDER BY turn)
END AS version
FROM requests LEFT JOIN highest USING (model_name)
"""

ALIAS_HISTORY = """
WITH events AS (SELECT DISTINCT * FROM alias_events)
SELECT
    event_id, model_name, alias, version, true AS applied,
    lag(version) OVER history AS previous_version, lead(set_at) OVER history AS replaced_at,
    lead(event_id) OVER history IS NULL AS is_current
FROM events SEMI JOIN model_versions USING (model_name, version)
WINDOW history AS (PARTITION BY model_name, alias ORDER BY set_at, event_id)
UNION ALL
SELECT event_id, model_name, alias, version, false, NULL, NULL, false
FROM events ANTI JOIN model_versions USING (model_name, version)
"""

BEST_RUN_PROMOTIONS = f"""
WITH {_PROMOTION_CANDIDATES_CTE}
SELECT model_name, run_id, accuracy, version_before AS previous_version, new_version
FROM contenders LEFT JOIN production USING (model_name) WHERE place = 1
"""

RUNNER_UP_PROMOTIONS = f"""
WITH {_PROMOTION_CANDIDATES_CTE}
SELECT
    model_name, if(run_id IS NULL, 'too_few_runs', 'promoted') AS status, run_id, accuracy,
    version_before, coalesce(new_version, version_before) AS version_after
FROM (SELECT DISTINCT model_name FROM experiments WHERE model_name IS NOT NULL)
LEFT JOIN (SELECT * FROM contenders WHERE place = 2) USING (model_name)
LEFT JOIN production USING (model_name)
"""

ROLLBACKS = f"""
WITH {_PROMOTION_CANDIDATES_CTE}
SELECT
    model_name, run_id AS best_run_id,
    if(max(version) IS NULL, 'not_registered', 'rolled_back') AS status,
    version_before, coalesce(max(version), version_before) AS version_after
FROM contenders
LEFT JOIN model_versions USING (model_name, run_id)
LEFT JOIN production USING (model_name)
WHERE place = 1 GROUP BY model_name, run_id, version_before
"""

PRODUCTION_REVIEW = f"""
WITH RECURSIVE {RUNS_CTE}, {ALIASES_CTE}, {FLOWERS_CTE},
{build_predictions_cte("answers", FLOWER, "flowers", "sample_id", build_aliased_models_query(FLOWER, "production"))},
versions AS (SELECT * FROM model_versions WHERE model_name = 'iris_classifier'),
ranking AS (
    SELECT count(*) AS n_runs, list(run_id ORDER BY accuracy DESC, start_time, run_id) AS run_ids
    FROM measured_runs JOIN experiments USING (experiment_id) WHERE name = 'iris_classification'
),
drill AS (
    SELECT
        (SELECT version FROM aliases WHERE model_name = 'iris_classifier' AND alias = 'production')
            AS version_before,
        (SELECT avg((prediction = target)::INT) FROM answers JOIN flowers ON row_id = sample_id)
            AS production_accuracy,
        n_runs, run_ids[1] AS best_run_id, run_ids[2] AS runner_up_run_id,
        (SELECT max(version) + 1 FROM versions WHERE n_runs > 1) AS new_version,
        (SELECT max(version) FROM versions WHERE n_runs > 1 AND run_id = run_ids[1]) AS restored
    FROM ranking
)
SELECT * EXCLUDE (restored), CASE
    WHEN n_runs < 2 THEN 'too_few_runs'
    WHEN restored IS NULL THEN 'not_registered'
    ELSE 'rolled_back'
END AS status, coalesce(restored, new_version, version_before) AS version_after
FROM drill
"""

IMPORTED_VERSIONS = f"""
WITH {ALIASES_CTE},
named AS (SELECT model_name, version, list(alias ORDER BY alias) AS names FROM aliases GROUP BY ALL)
SELECT
    model_name, version AS old_version,
    row_number() OVER (PARTITION BY model_name ORDER BY version) AS new_version,
    run_id, coalesce(names, []) AS aliases
FROM model_versions LEFT JOIN named USING (model_name, version)
"""
