"""Tests for column expressions against plain Python. All malformed CSV and JSON input is synthetic."""

import csv
import json
import math
import random
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from coppice.functions import strict_json
from coppice.functions.addresses import address_form
from coppice.functions.csv_fields import split_fields, try_cast_field
from coppice.functions.numbers import (
    format_fixed_point,
    fraction_sort_key,
    multiply_as_decimal,
)
from coppice.functions.text import pad_left, pad_right
from coppice.operators.requests import parse_requests
from tests.support import create_df

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, type_name, values):
    df = create_df(spark, f"x {type_name}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


@pytest.mark.parametrize("places", [1, 4])
def test_fixed_point_rounds_using_exact_binary_value(spark, places):
    midpoints = [(step + 0.5) / 10**places for step in range(2000)]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints[:200]
        for direction in (0, 9)
    ]
    values = [
        *midpoints,
        *adjacent_floats,
        0.90625,
        0.03125,
        0.99995,
        9.99995,
        -0.0,
        -1e-9,
        5e-324,
        2.0**62,
    ]
    values += [
        2.0**63,
        -(2.0**70),
        math.nextafter(2.0**200, 0),
        1e23,
        1.7976931348623157e308,
    ]
    formatted = evaluate(
        spark, lambda x: format_fixed_point(x, places), "double", values
    )
    assert formatted == [f"{value:.{places}f}" for value in values]


@few_large_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=100
    )
)
def test_fixed_point_matches_python_formatting(spark, values):
    formatted = evaluate(spark, lambda x: format_fixed_point(x, 4), "double", values)
    assert formatted == [f"{value:.4f}" for value in values]


def test_padding_counts_code_points_and_never_truncates(spark):
    texts = ["", "🌲", "사기", "longer than four"]
    assert evaluate(spark, lambda x: pad_left(x, 4), "string", texts) == [
        f"{t:>4}" for t in texts
    ]
    assert evaluate(spark, lambda x: pad_right(x, 4), "string", texts) == [
        f"{t:<4}" for t in texts
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    n = 10**12
    pairs = [(n, n + 1), (n - 1, n), (1, 3), (n, 3 * n), (0, 7), (5, 5)]
    assert pairs[0][0] / pairs[0][1] == pairs[1][0] / pairs[1][1]
    df = create_df(spark, "a bigint, b bigint", pairs)
    sort_keys = [
        tuple(row[0])
        for row in df.select(fraction_sort_key(col("a"), col("b"))).collect()
    ]
    assert sort_keys == [divmod(int(Fraction(a, b) * 10**26), 10**13) for a, b in pairs]


def test_multiplying_large_counts_does_not_overflow(spark):
    assert evaluate(
        spark, lambda x: multiply_as_decimal(x, x), "bigint", [10**12 + 1]
    ) == [(10**12 + 1) ** 2]


def test_split_fields_matches_python_csv_module(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('"",, a\\é', k=rng.randrange(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'long ""text"", ' * 5000 + '",end')
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, split_fields, "string", lines) == expected


@pytest.mark.parametrize(
    "type_name, accepted, refused",
    [
        (
            "int",
            {"+7": 7, "-0": 0, "007": 7},
            ["1.0", " 1", "1\n", "2147483648", "٣", "1L"],
        ),
        (
            "double",
            {"5": 5, "5.": 5, ".5": 0.5, "1e-3": 0.001},
            [".", "1d", "1e999", "inf", "0x1"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["t", "1", "yes", "falſe"]),
    ],
)
def test_field_casting_is_strict(spark, type_name, accepted, refused):
    values = evaluate(
        spark, lambda x: try_cast_field(x, type_name), "string", [*accepted, *refused]
    )
    assert values == [*accepted.values(), *[None] * len(refused)]


def test_address_form_classifies_model_uris(spark):
    uris_by_form = {
        "alias": ["models:/m@production", "models:/a@b@c", "models:/a/b@ "],
        "run": ["runs:/abc/model"],
        "path": [
            "artifacts/1/model",
            " models:/m@x",
            "Runs:/abc/model",
            "s3a://bucket/model",
        ],
        "invalid": [
            None,
            "",
            "models:/m",
            "models:/m@x@",
            "runs:/a/b/model",
            "runs:/a/model\n",
        ],
    }
    for form, uris in uris_by_form.items():
        assert set(evaluate(spark, address_form, "string", uris)) == {form}


def get_reference_parser_errors(body, fields):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            body, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return ["body:malformed"]

    def is_number(value):
        number_match = isinstance(value, str) and re.fullmatch(
            json.scanner.NUMBER_RE, value
        )
        return bool(number_match) and math.isfinite(float(value))

    invalid_fields = [name for name in fields if not is_number(record.get(name))]
    return [
        f"{name}:{'not_a_number' if name in record else 'missing'}"
        for name in invalid_fields
    ]


@pytest.mark.parametrize("key_limit", [50_000, 0], ids=["in the JVM", "as if outsized"])
def test_fuzzed_request_validation_matches_python_json_parser(
    spark, monkeypatch, key_limit
):
    monkeypatch.setattr(strict_json, "_MAX_KEY_LENGTH", key_limit)
    rng = random.Random(0)
    valid_bodies = [
        '{"a": 1.5, "b": "2e1"}',
        '{"x":{"a":[1,null]},"a":-0,"y":"\\u00e9\\n","b":7,"a":3}',
    ]
    fuzz_tokens = [*"{}[]\",:' \\.e-+0\n\t\x00\x0b\u00a0\ufeff"]
    fuzz_tokens += ["NaN", "null", "/**/", "e999", ',"b":']
    bodies = [
        *valid_bodies,
        '{"\\u0061":1,"b":2}',
        '{"a":1,"b":2},{"_seal":""}]}',
        "{}",
        "1",
        '""',
    ]
    for _ in range(8000):
        chars = list(rng.choice(valid_bodies))
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", *fuzz_tokens]
            )
        bodies.append("".join(chars))
    padded_rows = [(body if key_limit else body.rjust(1001),) for body in bodies]
    parsed_df = parse_requests(create_df(spark, "body string", padded_rows), ["a", "b"])
    for row in parsed_df.collect():
        assert row.errors == get_reference_parser_errors(row.body, ["a", "b"]), repr(
            row.body
        )
        assert row.is_valid == (not row.errors)
        if row.is_valid:
            assert (row.a, row.b) == tuple(
                float(json.loads(row.body)[name]) for name in "ab"
            )
