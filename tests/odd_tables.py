"""Generate a small dataset that satisfies only the minimum guarantees of the table contracts.

All data is synthetic, including the malformed requests and CSV text. Values are sampled from
short lists of edge cases, so nulls, ties, duplicates and dangling references are common.
"""

import json
import math
import random

from coppice.sources import schemas
from coppice.tasks import FLOWER, FRAUD
from tests.support import timestamp_at, create_df

NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    0.25,
    0.5,
    0.75,
    0.90625,
    1e9,
]
TEXTS = [
    None,
    "",
    " ",
    "missing",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    "～",
    "🌲",
    "it's \\ ${x}",
]
MODEL_NAMES = ["iris_classifier", "fraud_classifier", "m", "M", "m@1", "", "a/b"]
RUN_IDS = [f"r{i}" for i in range(40)]
JSON_VALUES = [
    *(
        "null",
        "true",
        "[1]",
        '{"a": 1}',
        "NaN",
        "1e999",
        "01",
        "1.",
        "+1",
        "'1'",
        "-0",
        "1E+1",
    ),
    *(
        '""',
        '" 5"',
        '"5\\n"',
        '"3d"',
        '"1e999"',
        '"\\u0035"',
        '"5.5"',
        '".5"',
        "9" * 20,
    ),
]
CSV_FIELDS = [
    *(
        "",
        "NA",
        '"NULL"',
        "none",
        " 1",
        "1 ",
        "+7",
        "5.",
        ".5",
        "1e3",
        "1e999",
        "1d",
        "0x1",
        "٣",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        '"3"',
        '"a,b"',
        '"say ""hi"""',
        '"open',
        'mid"quote',
    ),
    *("TRUE", "false", "a\rb"),
]


def write_edge_case_tables(spark, data_folder, seed=0):
    rng = random.Random(seed)
    tables = {
        "card_transactions": (
            schemas.CARD_TRANSACTIONS,
            _with_duplicates(rng, _generate_transactions(rng)),
        ),
        "flower_samples": (schemas.FLOWER_SAMPLES, _generate_samples(rng)),
        "predict_requests": (
            schemas.PREDICT_REQUESTS,
            _with_duplicates(rng, _generate_requests(rng)),
        ),
        "data_files": (schemas.DATA_FILES, _generate_files(rng)),
        "file_pins": (schemas.FILE_PINS, _generate_pins(rng)),
        "experiments": (schemas.EXPERIMENTS, _generate_experiments(rng)),
        "training_runs": (schemas.TRAINING_RUNS, _generate_runs(rng)),
        "tracking_calls": (
            schemas.TRACKING_CALLS,
            _with_duplicates(rng, _generate_tracking_calls(rng)),
        ),
        "model_versions": (schemas.MODEL_VERSIONS, _generate_model_versions(rng)),
        "alias_events": (
            schemas.ALIAS_EVENTS,
            _with_duplicates(rng, _generate_alias_events(rng)),
        ),
        "prediction_log": (
            schemas.PREDICTION_LOG,
            _with_duplicates(rng, _generate_predictions(rng)),
        ),
        "saved_models": (schemas.SAVED_MODELS, _generate_saved_models(rng)),
    }
    for name, (schema, rows) in tables.items():
        df = create_df(spark, schema, list(rows))
        if name == "model_versions":
            df = df.drop("call_id")
        df.coalesce(3).write.parquet(f"{data_folder}/{name}.parquet")


def make_stump(feature, threshold, low_probs, high_probs):
    """Build a single-split decision tree in the saved model format."""
    root = {"feature": feature, "threshold": threshold, "low": 2, "high": 1}
    return [root, {"shares": high_probs}, {"shares": low_probs}]


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, repeat one row to fill about a third of the table, and shuffle."""
    rows = list(rows)
    rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return timestamp_at(
        rng.choice([0, 1, 2, 60 * 24 * 90 - 1, 60 * 24 * 90, 60 * 24 * 365 * 80])
    )


def _random_number(rng):
    return rng.choice(NUMBERS) if rng.random() < 0.4 else round(rng.uniform(0, 8), 1)


def _generate_transactions(rng):
    for txn_id in range(-5, 150):
        numeric_values = [
            _random_number(rng),
            rng.choice([None, 0, 3, 99]),
            *(_random_number(rng) for _ in range(3)),
        ]
        categorical_values = rng.choices(TEXTS, k=4)
        label = rng.choice([None, 0, 0, 0, 1, 1, 2, -1])
        if label is None:
            categorical_values[0] = "only unlabelled"
        yield txn_id, 1, rng.choice([None, 1, 2]), _random_timestamp(
            rng
        ), *numeric_values, *categorical_values, label


def _generate_samples(rng):
    for sample_id in range(150):
        measurements = [_random_number(rng) for _ in range(4)]
        yield sample_id, *measurements, None, None, None, rng.choice(
            [None, 0, 0, 1, 1, 2, 2, 7]
        )


def _generate_requests(rng):
    for request_id in range(300):
        keys = [
            *FLOWER.numeric,
            *rng.sample([*FLOWER.numeric, "Sepal_Length", "_seal"], 2),
        ]
        members = [
            f"{json.dumps(key)}: {rng.choice(JSON_VALUES) if rng.random() < 0.15 else value}"
            for key, value in zip(
                rng.sample(keys, rng.choice([5, 6, 6])), rng.sample(range(12), 6)
            )
        ]
        body = "{" + ", ".join(members) + "}"
        edge_case_bodies = [
            None,
            "",
            "null",
            "{}",
            f"[{body}]",
            body[:-1],
            body * 2,
            f"{body},{body}",
        ]
        edge_case_bodies += [f"{body}]}}", body[:-1] + ",}", f" \n{body}\t"]
        yield request_id, _random_timestamp(rng), (
            rng.choice(edge_case_bodies) if rng.random() < 0.2 else body
        )


def _generate_files(rng):
    for file_index in range(60):
        task = rng.choice([FRAUD, FLOWER])
        header = [column.heading for column in task.csv_columns]
        header += rng.sample([header[0], "extra", "", '"x,y"'], rng.randrange(3))
        header = rng.sample(header, len(header) - (rng.random() < 0.15))
        lines = [",".join(header)]
        for _ in range(rng.choice([0, 1, 2, 12])):
            n_fields = len(header) + rng.choice([0, 0, 0, 0, -2, 1])
            fields = [
                rng.choice(CSV_FIELDS if rng.random() < 0.15 else "012")
                for _ in range(n_fields)
            ]
            lines += [",".join(fields)] + rng.choice(
                [[], [], [], [""], [lines[0]], [" "]]
            )
        line_ending = rng.choice(["\n", "\r\n"])
        content = (
            rng.choice(["", "\ufeff", line_ending])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
        if rng.random() < 0.1:
            content = rng.choice(["", "\ufeff", "\n\r\n"])
        suffix = rng.choice([".csv"] * 8 + [".CSV", ".txt"])
        yield f"{task.csv_prefix}수집 +%{file_index}{suffix}", timestamp_at(0), content
    yield "empty.txt", timestamp_at(0), ""


def _generate_pins(rng):
    empty_file_md5 = "d41d8cd98f00b204e9800998ecf8427e"
    for pin_id in range(30):
        path = rng.choice(["empty.txt", "gone.txt", f"flowers/수집 +%{pin_id}.csv"])
        yield pin_id, path, rng.choice(
            [empty_file_md5, empty_file_md5.upper()]
        ), rng.choice([None, 0, 1]), _random_timestamp(rng)


def _generate_experiments(rng):
    yield 0, FLOWER.experiment, FLOWER.model_name, timestamp_at(0)
    for experiment_id, name in enumerate(TEXTS[1:8], start=1):
        yield experiment_id, name, rng.choice(
            [None, "unregistered", *MODEL_NAMES]
        ), _random_timestamp(rng)


def _random_entries(rng, keys, values):
    entries = [{"key": rng.choice(keys), "value": rng.choice(values)} for _ in range(6)]
    return rng.choice([None, [], [*entries, None], entries, entries, entries])


def _generate_runs(rng):
    param_names = [
        None,
        "n_estimators",
        "max_depth",
        "min_samples_split",
        "class_weight",
    ]
    for run_id in RUN_IDS[:30] + [f"s{i}" for i in range(120)] + ["", "a/b"]:
        params = _random_entries(rng, param_names, [None, "", "None", "5", "5.0"])
        metrics = _random_entries(
            rng, [None, "accuracy", "accuracy", "Accuracy", "train_acc"], NUMBERS
        )
        path = rng.choice([None, "", "shared", "runs:/r1/model", f"artifacts/{run_id}"])
        experiment_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 8, 9])
        name = rng.choice([*TEXTS, "n" * 40])
        yield run_id, experiment_id, name, "FAILED", _random_timestamp(
            rng
        ), params, metrics, path


def _generate_tracking_calls(rng):
    model_uris = [
        "shared",
        "artifacts/r2",
        "runs:/a/b/model",
        "runs://model",
        "models:/m@",
        "runs:",
    ]
    model_uris += [f"runs:/{run_id}/model" for run_id in RUN_IDS[25:35]] + [
        "runs:/r1/model\n"
    ]
    model_uris += [f"models:/{name}@production" for name in MODEL_NAMES]
    for call_id in range(700):
        kind = rng.choice(
            ["start", "param", "metric", "model", "end", "register", "load", "Start"]
        )
        names_by_kind = {"start": TEXTS, "register": [None, "new", *MODEL_NAMES]}
        name = rng.choice(
            names_by_kind.get(kind, [None, "", "accuracy", "accuracy", "max_depth"])
        )
        text = rng.choice(
            [None, "", *(model_uris if kind == "load" else ["5", "5.0", "KILLED"])]
        )
        run_id = rng.choice([None, f"lone{call_id}", *RUN_IDS])
        yield call_id, _random_timestamp(rng), kind, run_id, name, text, rng.choice(
            NUMBERS
        )


def _generate_model_versions(rng):
    yield from [(FLOWER.model_name, 1, "r0", "p"), (FLOWER.model_name, 2, "r1", "p")]
    yield FRAUD.model_name, 1, "r2", "p"
    for name in MODEL_NAMES:
        for version in rng.sample(range(3, 40), 25):
            yield name, version, rng.choice(
                [*RUN_IDS, f"s{version}"]
            ), f"path/{version}"


def _generate_alias_events(rng):
    for event_id in range(200):
        alias = rng.choice(
            ["production", "Production", "staging", "", "1@production", "🌲", "～"]
        )
        name = rng.choice(["unknown", "unregistered", *MODEL_NAMES])
        yield event_id, name, alias, rng.choice(
            [1, 40, rng.randrange(45)]
        ), _random_timestamp(rng)
    latest_timestamp = timestamp_at(60 * 24 * 365 * 80)
    yield 200, FLOWER.model_name, "production", 1, latest_timestamp
    yield 201, FLOWER.model_name, "staging", 2, latest_timestamp
    yield 202, FRAUD.model_name, "production", 1, latest_timestamp


def _generate_predictions(rng):
    for _ in range(600):
        run_id = rng.choice(RUN_IDS[:3] * 12 + RUN_IDS)
        txn_id = rng.choice([None, rng.randrange(170)])
        actual = rng.choice([None, 0, 0, 1, 1, 2, -1])
        predicted = rng.choice([0, 0, 1, 1, 5])
        score = rng.choice([*NUMBERS, 1e308, rng.random(), rng.random() / 1e6])
        yield run_id, txn_id, rng.random() < 0.8, actual, predicted, score, _random_timestamp(
            rng
        )


def _generate_saved_models(rng):
    def make_numeric_features(task, fill_value):
        names = rng.sample(task.numeric, len(task.numeric))
        return [
            {"field": name, "fill": fill_value, "mean": 2.0, "scale": 4.0}
            for name in names
        ]

    flower_probs = [
        [0.5, 0.5, 0.0],
        [0.0, 0.5, 0.5],
        [0.25, 0.0, 0.75],
        [1.0, 0.0, 0.0],
    ]
    for run_id in ("r0", "r1"):
        trees = [
            make_stump(feature, 0.5, *rng.sample(flower_probs, 2))
            for feature in range(3)
        ]
        yield run_id, "flower", make_numeric_features(FLOWER, None), [
            *trees,
            [{"shares": [0.25, 0.5, 0.25]}],
        ]
    categorical_features = [
        {"field": "country", "category": text} for text in ("missing", "", "é")
    ]
    for run_id in ("r2", "r3"):
        features = (
            categorical_features[:2]
            + make_numeric_features(FRAUD, 4.0)
            + categorical_features[2:]
        )
        trees = [
            make_stump(feature, 0.5, [0.75, 0.25], [0.0, 1.0]) for feature in range(8)
        ]
        yield run_id, "fraud", features, trees[: rng.choice([6, 8])]
