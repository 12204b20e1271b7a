"""Reference SQL for the experiment and run queries."""

from coppice.queries.shared_sql import CALLS_CTE, RUNS_CTE


def _build_writes_cte(entries_col: str, call_kind: str, value_col: str) -> str:
    return f"""{CALLS_CTE},
writes AS (
    SELECT * FROM (
        SELECT run_id, unnest({entries_col}).key AS key, unnest({entries_col}).value AS value,
            0 AS source, generate_subscripts({entries_col}, 1) AS turn
        FROM training_runs
        UNION ALL SELECT run_id, name, {value_col}, 1, turn FROM calls WHERE kind = '{call_kind}'
    )
    WHERE run_id IS NOT NULL AND key IS NOT NULL AND value IS NOT NULL
)"""


# Excludes `experiment_id`, because a new experiment may be assigned any unused ID.
ENSURED_EXPERIMENTS = f"""
WITH {CALLS_CTE},
requested AS (
    SELECT name, count(*) AS n_starts, min(called_at) AS first_start
    FROM calls WHERE kind = 'start' AND name <> '' GROUP BY name
)
SELECT
    name, experiment_id IS NULL AS is_new, coalesce(n_starts, 0) AS n_starts,
    coalesce(created_at, first_start) AS created_at
FROM experiments FULL JOIN requested USING (name)
"""

MERGED_RUNS = f"""
WITH {CALLS_CTE}, {RUNS_CTE},
starts AS (
    SELECT * FROM calls WHERE kind = 'start' AND name <> '' AND run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY turn) = 1
),
news AS (
    SELECT
        run_id,
        arg_max(if(kind = 'start', 'RUNNING', text_value), turn)
            FILTER (kind = 'start' AND name <> '' OR kind = 'end') AS status,
        arg_max(text_value, turn) FILTER (kind = 'model') AS model_path,
        arg_max(num_value, turn) FILTER (kind = 'metric' AND name = 'accuracy') AS accuracy
    FROM calls GROUP BY run_id
)
SELECT
    run_id,
    runs.start_time IS NULL AS is_new,
    if(is_new, starts.name, experiments.name) AS experiment_name,
    if(is_new, starts.text_value, runs.run_name) AS run_name,
    if(is_new, starts.called_at, runs.start_time) AS start_time,
    coalesce(news.status, runs.status) AS status,
    coalesce(news.model_path, runs.model_path) AS model_path,
    CASE WHEN isfinite(coalesce(news.accuracy, runs.accuracy))
        THEN coalesce(news.accuracy, runs.accuracy) END AS accuracy
FROM runs
FULL JOIN starts USING (run_id)
LEFT JOIN news USING (run_id)
LEFT JOIN experiments USING (experiment_id)
"""

RESOLVED_PARAMS = f"""
WITH {_build_writes_cte("params", "param", "text_value")}
SELECT
    run_id, key AS param_key, param_value, count(*) AS n_writes,
    count(*) FILTER (value <> param_value) AS n_refused
FROM (
    SELECT *, first(value) OVER (PARTITION BY run_id, key ORDER BY source, turn) AS param_value
    FROM writes
)
GROUP BY ALL
"""

LATEST_METRICS = f"""
WITH {_build_writes_cte("metrics", "metric", "num_value")}
SELECT
    run_id, key AS metric_key, CASE WHEN isfinite(value) THEN value END AS metric_value,
    count(*) OVER (PARTITION BY run_id, key) AS n_writes
FROM writes
QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY source DESC, turn DESC) = 1
"""

EXPERIMENT_RUNS = f"""
WITH {RUNS_CTE}
SELECT run_id, experiment_id, run_name, accuracy, 'runs:/' || run_id || '/model' AS model_uri
FROM measured_runs JOIN experiments USING (experiment_id) WHERE name = 'iris_classification'
"""

LEADERBOARD = f"""
WITH {RUNS_CTE}
SELECT
    run_id, experiment_id, run_name, accuracy, count(*) OVER rivals AS n_runs,
    row_number() OVER (rivals ORDER BY accuracy DESC, start_time, run_id) AS place,
    row_number() OVER (rivals ORDER BY accuracy DESC, start_time DESC, run_id) AS place_newest_first
FROM measured_runs WINDOW rivals AS (PARTITION BY experiment_id)
"""

BEST_RUNS = f"""
WITH {RUNS_CTE}
SELECT
    experiment_id, run_id, run_name, accuracy,
    count(*) OVER (PARTITION BY experiment_id, accuracy) AS n_tied,
    lead(run_id) OVER ranking AS runner_up_run_id, lead(accuracy) OVER ranking AS runner_up_accuracy
FROM measured_runs
WINDOW ranking AS (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time, run_id)
QUALIFY row_number() OVER ranking = 1
"""

RUN_NAMES = f"""
WITH {RUNS_CTE}, named AS (SELECT *, 'n' || trees || '_d' || max_depth AS derived_name FROM runs)
SELECT run_id, derived_name, CASE WHEN derived_name IS NOT NULL THEN
    count(DISTINCT (min_samples_split, class_weight))
        OVER (PARTITION BY experiment_id, derived_name)
END AS n_settings
FROM named
"""

OVERFITTING_BY_PARAMS = f"""
WITH {RUNS_CTE}
SELECT
    coalesce(trees, 'None') AS n_estimators, max_depth, min_samples_split, class_weight,
    count(*) AS n_runs, count(DISTINCT experiment_id) AS n_experiments,
    avg(accuracy) AS mean_accuracy, avg(train_acc) AS mean_train_acc,
    max(train_acc - accuracy) AS max_gap
FROM measured_runs WHERE isfinite(train_acc) GROUP BY ALL
"""
