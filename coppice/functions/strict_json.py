"""Strict parsing of JSON objects and numbers on top of Spark's permissive JSON reader."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    from_json,
    get,
    lit,
    md5,
    octet_length,
    regexp_count,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from coppice.functions.long_json import NUMBER_PATTERN, abridged
from coppice.functions.numbers import finite_or_null
from coppice.functions.text import is_full_match

# The JVM parser's limits on digits per number, nesting depth and key length.
_MAX_DIGITS = 1000
_MAX_DEPTH = 1000
_MAX_KEY_LENGTH = 50_000

_CHECKSUM_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def shrink_oversized_json(body: Column, keys: Sequence[str]) -> Column:
    """Replace bodies that may exceed the JVM parser's limits with a compact equivalent for `keys`.

    Only those bodies are sent to Python. The digit limit is divided by three because a number has
    at most three digit sequences: integer, fraction and exponent.
    """
    n_bytes = octet_length(body)
    is_oversized = (n_bytes > _MAX_DIGITS) & (
        (n_bytes > _MAX_KEY_LENGTH)
        | body.rlike(f"[0-9]{{{_MAX_DIGITS // 3}}}")
        | (regexp_count(body, lit(r"[\[{]")) > _MAX_DEPTH // 2)
    )

    @arrow_udf("string")
    def shrink_json(bodies: pa.Array) -> pa.Array:
        if bodies.null_count == len(bodies):
            return bodies
        return pa.array(
            [text and abridged(text, keys) for text in bodies.to_pylist()], bodies.type
        )

    return when(is_oversized, shrink_json(when(is_oversized, body))).otherwise(body)


def parse_with_checksum(body: Column, keys: Sequence[str]) -> Column:
    """Parse a body with its checksum appended, for validation by `extract_validated_object`.

    `from_json` stops after the first value and ignores trailing text. Here the parser reads the
    checksum as the second array element only if the body was exactly one value. A body cannot
    forge this, since it would have to contain its own checksum.
    """
    item_schema = StructType(
        [StructField(name, StringType()) for name in (*keys, _CHECKSUM_FIELD)]
    )
    schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    envelope = concat(
        lit('{"items":['),
        body,
        lit(f',{{"{_CHECKSUM_FIELD}":"'),
        md5(body),
        lit('"}]}'),
    )
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def extract_validated_object(body: Column, parsed: Column) -> Column:
    """Return the requested keys as a struct of strings; null unless the body is one valid object.

    Duplicate keys resolve to their last value. A missing key or a null value gives a null field.
    """
    items = parsed["items"]
    is_valid = (
        parsed[_CORRUPT_RECORD_FIELD].isNull()
        & (size(items) == 2)
        & (get(items, 1)[_CHECKSUM_FIELD] == md5(body))
    )
    return when(is_valid, get(items, 0))


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null if it is invalid or not finite."""
    return when(
        is_full_match(text, NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )
