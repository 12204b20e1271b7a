"""Reference SQL for the data preparation queries."""

from coppice.queries.shared_sql import (
    ALIASES_CTE,
    TRANSACTIONS_CTE,
    build_aliased_models_query,
    vectors,
)
from coppice.tasks import FLOWER, FRAUD


def _render_for_columns(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(
        template.format(name=name, turn=index) for index, name in enumerate(columns)
    )


_FINITE_TEMPLATE = "CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
_MEDIAN_TEMPLATE = f"(SELECT median({_FINITE_TEMPLATE}) FROM labelled)"

_NUMERIC_SLOT_TEMPLATE = f"""
    SELECT
        0 AS block, {{turn}} AS turn, '{{name}}' AS field, NULL::VARCHAR AS category,
        {_MEDIAN_TEMPLATE} AS fill, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (SELECT coalesce({_FINITE_TEMPLATE}, {_MEDIAN_TEMPLATE}) AS x FROM labelled) HAVING count(x) > 0"""

_CATEGORY_SLOTS_TEMPLATE = """
    SELECT DISTINCT 1, {turn}, '{name}', coalesce({name}, 'missing'), NULL, NULL, NULL
    FROM labelled"""

_FEATURE_SLOTS_CTE = f"""{TRANSACTIONS_CTE},
positions AS (
    SELECT
        (row_number() OVER (ORDER BY block, turn, category) - 1)::INT AS feature_index,
        field, category, fill, mean, scale
    FROM (
        {_render_for_columns(_NUMERIC_SLOT_TEMPLATE, FRAUD.numeric, " UNION ALL ")}
        UNION ALL {_render_for_columns(_CATEGORY_SLOTS_TEMPLATE, FRAUD.categorical, " UNION ALL ")}
    )
)"""

_FITTED_PREPROCESSOR = "SELECT 0 AS run_id, list(positions ORDER BY feature_index) AS features FROM positions"

DATASET_SUMMARY = f"""
WITH {TRANSACTIONS_CTE}
SELECT
    count(*) AS n_rows,
    8 AS n_features,
    count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_fraud,
    n_fraud / nullif(n_labelled, 0) AS fraud_share,
    count(*) FILTER (
        {_render_for_columns(f"{_FINITE_TEMPLATE} IS NULL", FRAUD.numeric, " OR ")}
        OR {_render_for_columns("{name} IS NULL", FRAUD.categorical, " OR ")}
    ) AS n_incomplete
FROM transactions
"""

FEATURES_AND_LABEL = f"""
WITH {TRANSACTIONS_CTE}
SELECT
    txn_id, {_render_for_columns(_FINITE_TEMPLATE + " AS {name}", FRAUD.numeric)},
    merchant_category, card_type, country, is_fraud AS label
FROM labelled
"""

NUMERIC_COMPLETE_ROWS = f"""
SELECT sample_id, {", ".join(FLOWER.numeric)}, target FROM flower_samples
WHERE target IS NOT NULL AND {_render_for_columns("NOT isnan({name})", FLOWER.numeric, " AND ")}
"""

MEDIAN_IMPUTED_NUMERICS = f"""
WITH {TRANSACTIONS_CTE}
SELECT txn_id, {_render_for_columns(f"coalesce({_FINITE_TEMPLATE}, {_MEDIAN_TEMPLATE}) AS {{name}}", FRAUD.numeric)}
FROM transactions
"""

IMPUTED_CATEGORIES = f"""
SELECT DISTINCT txn_id, {_render_for_columns("coalesce({name}, 'missing') AS {name}", FRAUD.categorical)}
FROM card_transactions
"""

_SCALED_TEMPLATE = """
    ({name} - (SELECT avg({name}) FROM training))
    / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training) AS {name}"""

SCALED_MEASUREMENTS = f"""
WITH finite AS (
    SELECT sample_id, target, {_render_for_columns(_FINITE_TEMPLATE + " AS {name}", FLOWER.numeric)} FROM flower_samples
),
training AS (SELECT * FROM finite WHERE target IN (0, 1, 2))
SELECT sample_id, {_render_for_columns(_SCALED_TEMPLATE, FLOWER.numeric)} FROM finite
"""

ENCODED_CATEGORIES = f"""
WITH {_FEATURE_SLOTS_CTE},
{vectors("encoded", FRAUD, "transactions", "txn_id", f"{_FITTED_PREPROCESSOR} WHERE category IS NOT NULL")}
SELECT row_id AS txn_id, vector AS encoded, (3 - list_sum(vector))::INT AS n_unseen FROM encoded
"""

FEATURE_VECTORS = f"""
WITH {_FEATURE_SLOTS_CTE}, {vectors("transformed", FRAUD, "transactions", "txn_id", _FITTED_PREPROCESSOR)}
SELECT txn_id, is_fraud, vector AS features FROM transactions JOIN transformed ON row_id = txn_id
"""

PREPROCESSOR_POSITIONS = f"WITH {_FEATURE_SLOTS_CTE} SELECT * FROM positions"

PRODUCTION_FEATURE_VECTORS = f"""
WITH {TRANSACTIONS_CTE}, {ALIASES_CTE},
{vectors("prepared", FRAUD, "transactions", "txn_id", build_aliased_models_query(FRAUD, "production"))}
SELECT row_id AS txn_id, vector AS features FROM prepared
"""

BALANCED_WEIGHTS = f"""
WITH {TRANSACTIONS_CTE}
SELECT
    txn_id, is_fraud,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * count(*) OVER (PARTITION BY is_fraud))
        AS weight
FROM labelled
"""
