"""Common table expressions (CTEs) shared by the reference SQL queries."""

from coppice.tasks import FLOWER, FRAUD, Task

TRANSACTIONS_CTE = """
transactions AS (SELECT DISTINCT * FROM card_transactions),
labelled AS (SELECT * FROM transactions WHERE is_fraud IN (0, 1))"""

FLOWERS_CTE = f"""
flowers AS (
    SELECT * FROM flower_samples
    WHERE target IN (0, 1, 2) AND {" AND ".join(f"isfinite({name})" for name in FLOWER.numeric)}
)"""

CALLS_CTE = """
calls AS (
    SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS turn
    FROM (SELECT DISTINCT * FROM tracking_calls)
)"""

ALIASES_CTE = """
aliases AS (
    SELECT * FROM alias_events JOIN model_versions USING (model_name, version)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, alias ORDER BY set_at DESC, event_id DESC
    ) = 1
)"""

RUNS_CTE = """
runs AS (
    SELECT
        *,
        [entry.value FOR entry IN metrics IF entry.key = 'accuracy'][-1] AS accuracy,
        [entry.value FOR entry IN metrics IF entry.key = 'train_acc'][-1] AS train_acc,
        [entry.value FOR entry IN params IF entry.key = 'n_estimators'][1] AS trees,
        coalesce([entry.value FOR entry IN params IF entry.key = 'max_depth'][1], 'None')
            AS max_depth,
        coalesce([entry.value FOR entry IN params IF entry.key = 'min_samples_split'][1], 'None')
            AS min_samples_split,
        coalesce([entry.value FOR entry IN params IF entry.key = 'class_weight'][1], 'None')
            AS class_weight
    FROM training_runs
),
measured_runs AS (SELECT * FROM runs WHERE isfinite(accuracy))"""

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so check for these explicitly
# after stripping string contents from the request body.
REQUESTS_CTE = rf"""
bodies AS (
    SELECT
        request_id,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{{')
            AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'
            )
        THEN body END AS object
    FROM (SELECT DISTINCT * FROM predict_requests)
),
members AS (
    SELECT
        request_id,
        member.key,
        CASE WHEN regexp_full_match(
                member.value ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'
            ) AND isfinite(try_cast(member.value ->> '$' AS DOUBLE))
        THEN try_cast(member.value ->> '$' AS DOUBLE) END AS number
    FROM bodies, json_each(object) AS member
    WHERE member.key IN {FLOWER.numeric}
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
valid_requests AS (
    SELECT
        request_id,
        {", ".join(f"max(number) FILTER (key = '{name}') AS {name}" for name in FLOWER.numeric)}
    FROM members GROUP BY request_id HAVING count(number) = 4
)"""


def build_aliased_models_query(task: Task, *aliases: str) -> str:
    """Build a query that selects the task's saved models referenced by the given aliases."""
    return f"""
    SELECT * FROM saved_models WHERE run_id IN (
        SELECT run_id FROM aliases
        WHERE model_name = '{task.model_name}' AND list_contains({list(aliases)}, alias)
    )"""


def vectors(name: str, task: Task, table: str, key_col: str, models_query: str) -> str:
    """Build the CTE `name` with a feature `vector` per model (`run_id`) and row (`row_id`)."""
    numeric_cases = " ".join(
        f"WHEN '{field}' THEN {field}::DOUBLE" for field in task.numeric
    )
    string_cases = " ".join(
        f"WHEN '{field}' THEN {field}::VARCHAR" for field in task.features
    )
    return f"""
{name} AS (
    SELECT model.run_id, {key_col} AS row_id, [
        CASE
            WHEN entry.category IS NOT NULL
                THEN (coalesce(CASE entry.field {string_cases} END, 'missing') = entry.category)::DOUBLE
            WHEN isfinite(CASE entry.field {numeric_cases} END)
                THEN (CASE entry.field {numeric_cases} END - entry.mean) / entry.scale
            ELSE (entry.fill - entry.mean) / entry.scale
        END FOR entry IN model.features
    ] AS vector
    FROM {table}, ({models_query}) AS model
)"""


def build_predictions_cte(
    name: str, task: Task, table: str, key_col: str, models_query: str
) -> str:
    """Build the CTE `name` with `run_id`, `row_id`, `probability` and `prediction` columns.

    The recursive tree traversal keeps the feature vector in each row, so each step needs only a
    single join on the node's composite key.
    """
    avg_probabilities = ", ".join(
        f"avg(shares[{index + 1}])" for index in range(task.n_classes)
    )
    return f"""{vectors(f"{name}_vectors", task, table, key_col, models_query)},
{name}_nodes AS MATERIALIZED (
    SELECT run_id, tree, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM (
        SELECT run_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes FROM ({models_query})
    )
),
{name}_walk AS (
    SELECT run_id, row_id, tree, node, vector, NULL::DOUBLE[] AS shares
    FROM {name}_vectors JOIN {name}_nodes USING (run_id) WHERE node = 0
    UNION ALL
    SELECT
        run_id, row_id, tree, if(vector[feature + 1] <= threshold, low, high), vector, here.shares
    FROM {name}_walk JOIN {name}_nodes AS here USING (run_id, tree, node)
),
{name} AS MATERIALIZED (
    SELECT *, (list_position(probability, list_max(probability)) - 1)::INT AS prediction
    FROM (
        SELECT run_id, row_id, [{avg_probabilities}] AS probability
        FROM {name}_walk WHERE shares IS NOT NULL GROUP BY run_id, row_id
    )
)"""


SCORED_TRANSACTIONS_CTE = f"""{TRANSACTIONS_CTE}, {ALIASES_CTE},
{build_predictions_cte("answers", FRAUD, "transactions", "txn_id", build_aliased_models_query(FRAUD, "production"))},
scored AS (
    SELECT transactions.*, version AS model_version, prediction, probability[2] AS fraud_probability
    FROM transactions JOIN answers ON row_id = txn_id JOIN aliases USING (run_id)
    WHERE model_name = 'fraud_classifier' AND alias = 'production'
)"""

_LIVE_FLOWER_MODELS = build_aliased_models_query(FLOWER, "production", "staging")

SCORED_REQUESTS_CTE = f"""{REQUESTS_CTE}, {ALIASES_CTE},
{build_predictions_cte("answers", FLOWER, "valid_requests", "request_id", _LIVE_FLOWER_MODELS)},
scored AS (
    SELECT
        alias, row_id AS request_id, version AS model_version, prediction,
        {list(FLOWER.class_names)}[prediction + 1] AS class_name, probability
    FROM answers JOIN aliases USING (run_id) WHERE model_name = 'iris_classifier'
)"""
