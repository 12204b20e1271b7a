"""Model URIs: `models:/<name>@<alias>`, `runs:/<run_id>/model`, or an artifact path."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from coppice.functions.text import is_full_match

# Supported URI formats. A model name may contain '@', so an alias URI splits on the last one.
ALIAS_URI_PATTERN = r"models:/([\s\S]+)@([^@]+)"
RUN_URI_PATTERN = r"runs:/([^/]+)/model"
PATH_PATTERN = r"(?!models:|runs:)[\s\S]+"


def build_alias_uri(model_name: Column, alias: Column) -> Column:
    return concat(lit("models:/"), model_name, lit("@"), alias)


def build_run_uri(run_id: Column) -> Column:
    return concat(lit("runs:/"), run_id, lit("/model"))


def address_form(address: Column) -> Column:
    """Classify a model URI as `alias`, `run` or `path`; `invalid` if null, empty or malformed."""
    return (
        when(is_full_match(address, ALIAS_URI_PATTERN), "alias")
        .when(is_full_match(address, RUN_URI_PATTERN), "run")
        .when(is_full_match(address, PATH_PATTERN), "path")
        .otherwise("invalid")
    )
