"""DDL schemas for the standard tables: store tables first, then input tables."""

EXPERIMENTS = (
    "experiment_id bigint, name string, model_name string, created_at timestamp_ntz"
)

TRAINING_RUNS = """
    run_id string, experiment_id bigint, run_name string, status string, start_time timestamp_ntz,
    params array<struct<key: string, value: string>>,
    metrics array<struct<key: string, value: double>>,
    model_path string
"""

# `call_id` identifies the tracking call that requested the version, so no call is processed twice.
MODEL_VERSIONS = """
    model_name string, version bigint, run_id string, model_path string, call_id bigint
"""

ALIAS_EVENTS = """
    event_id bigint, model_name string, alias string, version bigint, set_at timestamp_ntz
"""

TREE = """
    array<struct<feature: int, threshold: double, low: int, high: int, shares: array<double>>>
"""

SAVED_MODELS = f"""
    run_id string, task string,
    features array<
        struct<field: string, category: string, fill: double, mean: double, scale: double>
    >,
    trees array<{TREE}>
"""

FILE_PINS = (
    "pin_id bigint, path string, md5 string, size bigint, pinned_at timestamp_ntz"
)

DATA_FILES = "path string, modified_at timestamp_ntz, content string"

PREDICT_REQUESTS = "request_id bigint, received_at timestamp_ntz, body string"

CARD_TRANSACTIONS = """
    txn_id bigint, card_id bigint, merchant_id bigint, occurred_at timestamp_ntz,
    amount double, hour int, transaction_count_1h double, distance_from_home_km double, age double,
    merchant_category string, card_type string, country string, memo string, is_fraud int
"""

FLOWER_SAMPLES = """
    sample_id bigint, sepal_length double, sepal_width double, petal_length double,
    petal_width double, site string, is_pressed boolean, remark string, target int
"""

TRACKING_CALLS = """
    call_id bigint, called_at timestamp_ntz, kind string, run_id string, name string,
    text_value string, num_value double
"""

PREDICTION_LOG = """
    run_id string, txn_id bigint, is_test boolean, actual int, predicted int, score double,
    scored_at timestamp_ntz
"""
