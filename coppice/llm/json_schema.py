"""Check JSON values against a JSON Schema, with built-in functions over variants only."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    md5,
    parse_json,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from coppice.errors import InputError

Schema = Mapping[str, Any]

SUPPORTED_KEYWORDS = frozenset(
    {"type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern", "items"}
    | {
        "properties",
        "required",
        "additionalProperties",
        "title",
        "description",
        "default",
    }
)
# The JSON type that a value's first character announces; any other starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_strict_json(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value without repeated keys, or else null.

    The parser overlooks what follows a value, so it is made to reach the text's own checksum.
    """
    sealed = concat(lit("["), text, lit(',"'), md5(text), lit('"]'))
    parsed = try_parse_json(sealed)
    is_whole = try_variant_get(parsed, "$[1]", "string") == md5(text)
    return when(is_whole, try_variant_get(parsed, "$[0]", "variant"))


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """A list of `<path>:<keyword>` for each rule that a variant breaks; none if it is SQL null.

    A keyword outside `KEYWORDS` is an error, so that no rule is silently skipped.
    """
    if unknown := set(schema) - SUPPORTED_KEYWORDS:
        raise InputError(
            f"unsupported schema keywords at {path}: {', '.join(sorted(unknown))}"
        )
    broken = [
        when(breaks, array(lit(f"{path}:{keyword}")))
        for keyword, breaks in _validate_value(value, schema).items()
    ]
    broken += _validate_properties(
        try_variant_get(value, "$", "map<string,variant>"), schema, path
    )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        broken.append(_validate_elements(items, schema["items"], f"{path}[]"))
    nothing = array().cast("array<string>")
    return array_distinct(
        concat(nothing, *[coalesce(some, nothing) for some in broken])
    )


def _validate_value(value: Column, schema: Schema) -> dict[str, Column]:
    text = to_json(value)
    types = create_map(
        *[lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair]
    )
    kind = when(text.isNotNull(), coalesce(types[substring(text, 1, 1)], lit("number")))
    number = when(kind == "number", text.try_cast("double"))
    string = when(kind == "string", try_variant_get(value, "$", "string"))

    def has_type(wanted: str | list[str]) -> Column:
        names = [wanted] if isinstance(wanted, str) else wanted
        is_integer = (kind == "number") & (number % 1 == 0)
        return kind.isin(names) | is_integer if "integer" in names else kind.isin(names)

    def is_among(options: list) -> Column:
        return text.isin([to_json(parse_json(lit(json.dumps(one)))) for one in options])

    holds = {
        "type": has_type,
        "enum": is_among,
        "minimum": lambda least: number >= least,
        "maximum": lambda most: number <= most,
        "minLength": lambda least: length(string) >= least,
        "maxLength": lambda most: length(string) <= most,
        "pattern": string.rlike,
    }
    return {
        keyword: ~rule(schema[keyword])
        for keyword, rule in holds.items()
        if keyword in schema
    }


def _validate_properties(members: Column, schema: Schema, path: str) -> list[Column]:
    properties = schema.get("properties", {})
    others = schema.get("additionalProperties", True)
    broken = [
        when(~map_contains_key(members, name), array(lit(f"{path}.{name}:required")))
        for name in schema.get("required", ())
    ]
    broken += [
        find_violations(members[name], own, f"{path}.{name}")
        for name, own in properties.items()
    ]
    extra = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    if others is False:
        broken.append(when(size(extra) > 0, array(lit(f"{path}:additionalProperties"))))
    elif others is not True:
        broken.append(_validate_elements(extra, others, f"{path}.*"))
    return broken


def _validate_elements(values: Column, schema: Schema, path: str) -> Column:
    return flatten(
        transform(values, lambda value: find_violations(value, schema, path))
    )
