"""Validate and score JSON requests in both batch and streaming queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    col,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)

from coppice.functions.strict_json import (
    parse_json_number,
    parse_with_checksum,
    extract_validated_object,
    shrink_oversized_json,
)
from coppice.operators.classifier import Classifier, lookup_class_name
from coppice.operators.relational import with_computed_once

# Upper bound for a plausible flower measurement, in centimetres.
MAX_PLAUSIBLE_VALUE = 10.0


def parse_requests(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Validate each `body` and add `errors`, `is_valid` and one double column per field.

    A body must be exactly one strict JSON object, or its only error is `body:malformed`. Each
    field must be present (otherwise `<field>:missing`) and contain a finite JSON number, quoted or
    unquoted (otherwise `<field>:not_a_number`). Other keys are ignored.
    """
    body, record = col("_body"), col("_record")

    def get_field_error(name: str) -> Column:
        has_key = array_contains(json_object_keys(body), name)
        error_code = when(has_key, f"{name}:not_a_number").otherwise(f"{name}:missing")
        return when(record[name].isNull(), error_code)

    raw_values = col("_texts")
    numeric_values = struct(
        *[parse_json_number(raw_values[name]).alias(name) for name in fields]
    )
    compact_body = shrink_oversized_json(col("body"), fields)
    parsed = with_computed_once(requests, "_body", compact_body)
    parsed = with_computed_once(parsed, "_parsed", parse_with_checksum(body, fields))
    parsed = parsed.withColumn("_texts", extract_validated_object(body, col("_parsed")))
    parsed = with_computed_once(
        parsed, "_record", when(raw_values.isNotNull(), numeric_values)
    )
    errors = when(record.isNull(), array(lit("body:malformed"))).otherwise(
        array_compact(array(*map(get_field_error, fields)))
    )
    n_valid_fields = sum(record[name].isNotNull().cast("int") for name in fields)
    return parsed.select(
        *requests.columns,
        errors.alias("errors"),
        (n_valid_fields == len(fields)).alias("is_valid"),
        *[record[name].alias(name) for name in fields],
    )


def assemble_features(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return valid requests with `features` in `fields` order and whether all are `in_range`."""
    in_range = (array_min("features") > 0) & (
        array_max("features") <= MAX_PLAUSIBLE_VALUE
    )
    valid_df = parsed.filter("is_valid").withColumn("features", array(*fields))
    return valid_df.withColumn("in_range", in_range)


def clear_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Null out the bodies of valid requests, which need not be cached or checkpointed."""
    return parsed.withColumn("body", when(~col("is_valid"), col("body")))


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return invalid requests with their bodies and validation errors, for quarantine."""
    return parsed.filter(~col("is_valid")).select("request_id", "body", "errors")


def score_requests(
    parsed: DataFrame,
    classifier: Classifier,
    version: int | None,
    class_names: Sequence[str],
) -> DataFrame:
    """Add `model_version`, `prediction`, `class_name` and `probability`; null for invalid requests."""
    output_cols = {
        "model_version": lit(version).cast("bigint"),
        "prediction": col("prediction"),
        "class_name": lookup_class_name(col("prediction"), class_names),
        "probability": col("probability"),
    }
    return classifier.score(parsed).withColumns(
        {name: when(col("is_valid"), expr) for name, expr in output_cols.items()}
    )


def response_json() -> Column:
    """Build the JSON response returned to the client for a scored request."""
    return to_json(struct("prediction", "class_name", "probability"))
