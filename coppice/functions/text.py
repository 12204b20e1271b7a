"""Helpers for full-string matching, padding, string array literals and quoting column names."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, from_json, length, lit, repeat


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def pad_left(text: Column, width: int) -> Column:
    """Left-pad to `width` code points. Unlike `lpad`, this never truncates longer strings."""
    return concat(repeat(lit(" "), width - length(text)), text)


def pad_right(text: Column, width: int) -> Column:
    """Right-pad to `width` code points. Unlike `rpad`, this never truncates longer strings."""
    return concat(text, repeat(lit(" "), width - length(text)))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an array literal of any length as a single expression that Catalyst constant-folds."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
