"""Split CSV lines into fields and parse their values strictly.

Spark's CSV source applies one header to all files, supports only one null marker and parses
`1d` as a number. Files with differing schemas need these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from coppice.functions.numbers import finite_or_null
from coppice.functions.text import is_full_match, string_array_literal

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# The content of a quoted field. Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. An unclosed quote runs to the end of line."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Return the field, or null if it matches a null marker."""
    return when(~array_contains(string_array_literal(NULL_MARKERS), field), field)


def try_cast_field(field: Column, data_type: str) -> Column:
    """Cast the field to `string`, `boolean`, `double` or an integer type; null if invalid."""
    if data_type == "string":
        return field
    if data_type == "boolean":
        return when(lower(field).isin("true", "false"), field.try_cast("boolean"))
    if data_type == "double":
        return when(
            is_full_match(field, DECIMAL_PATTERN),
            finite_or_null(field.try_cast("double")),
        )
    return when(is_full_match(field, INTEGER_PATTERN), field.try_cast(data_type))
