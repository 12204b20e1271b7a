"""Parse CSV lines into typed rows, rejected records, ingestion summaries and inferred schemas.

The input comes from `DataFolder.csv_lines`. Each line includes its file's header, so column order
may differ between files and lines can be parsed in any partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from coppice.functions.csv_fields import null_if_missing, split_fields, try_cast_field
from coppice.functions.text import string_array_literal
from coppice.operators.relational import with_computed_once
from coppice.tasks import CsvColumn


def validate_lines(lines_df: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse each line into `path`, `line_no`, `loadable`, typed columns and a rejection `reason`.

    A file is loadable if its header contains all the columns; for duplicate names, the first is
    used. Short lines are padded with nulls. A line is rejected if it has more fields than the
    header, or a non-missing value that fails to cast. `line` is kept only for rejected rows.
    """
    header = col("header")
    text = col("text")
    value = col("value")
    expected_names = string_array_literal([column.heading for column in columns])
    positions = array(
        *[array_position(header, column.heading).cast("int") for column in columns]
    )
    raw_values = [
        null_if_missing(get("fields", get("places", i) - 1))
        for i in range(len(columns))
    ]
    typed_values = [
        try_cast_field(get(text, i), column.type).alias(column.name)
        for i, column in enumerate(columns)
    ]
    missing_names = array_join(array_except(expected_names, header), ", ")
    reason = (
        when(header.isNull(), "the file is empty")
        .when(~col("loadable"), concat(lit("the header lacks "), missing_names))
        .when(_is_file_row(), None)
        .when(col("is_overlong"), "the line has more fields than the header")
    )
    for i, column in enumerate(columns):
        cast_failed = get(text, i).isNotNull() & value[column.name].isNull()
        reason = reason.when(
            cast_failed, f"{column.heading} is not of type {column.type}"
        )

    parsed_df = lines_df.withColumns(
        {"fields": split_fields(col("line")), "places": positions}
    )
    parsed_df = parsed_df.withColumns(
        {
            "loadable": array_min("places") > 0,
            "is_overlong": size("fields") > size(header),
        }
    )
    parsed_df = with_computed_once(parsed_df, "text", array(*raw_values))
    parsed_df = with_computed_once(parsed_df, "value", struct(*typed_values))
    return with_computed_once(parsed_df, "reason", reason).select(
        "path",
        "line_no",
        coalesce("loadable", lit(False)).alias("loadable"),
        "value.*",
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Return `path`, `line_no` and the typed columns of the data lines that passed validation."""
    return checked.filter(_is_accepted()).drop("loadable", "reason", "line")


def rejects(checked: DataFrame) -> DataFrame:
    """Return one row with a `reason` per rejected file (`line_no` 0) and per rejected line."""
    is_rejected = col("reason").isNotNull() & (_is_file_row() | col("loadable"))
    return checked.filter(is_rejected).select("path", "line_no", "line", "reason")


def get_file_statuses(checked: DataFrame) -> DataFrame:
    """Return each file's `path` and rejection `reason`, which is null for loadable files."""
    return checked.filter(_is_file_row()).select("path", "reason")


def summarize_ingestion(checked: DataFrame, label_col: str) -> DataFrame:
    """Count the data lines, loaded rows and loaded rows with label 1 for each file."""
    return checked.groupBy("path", "loadable").agg(
        count_if(~_is_file_row()).alias("n_lines"),
        count_if(_is_accepted()).alias("n_loaded"),
        count_if(_is_accepted() & (col(label_col) == 1)).alias("n_positive"),
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name, counts and type of each column in each file, inferred from all its lines.

    Integer and boolean columns are treated as non-nullable: a missing value widens them to
    `double` and `string` respectively.
    """
    text, cell_type = col("text"), col("kind")

    def can_cast(type_name: str) -> Column:
        return try_cast_field(text, type_name).isNotNull()

    narrowest_type = (
        when(text.isNull(), None)
        .when(~text.contains(".") & can_cast("bigint"), "bigint")
        .when(can_cast("double"), "double")
        .when(can_cast("boolean"), "boolean")
        .otherwise("string")
    )
    # With a non-outer explode, Catalyst would infer a filter that splits each file multiple times.
    exploded_header = posexplode_outer("header").alias("column_index", "name")
    cells_df = (
        lines_df.withColumn("fields", when(~_is_file_row(), split_fields(col("line"))))
        .select("path", "line_no", "fields", exploded_header)
        .filter(col("column_index").isNotNull())
        .withColumn("text", null_if_missing(get("fields", "column_index")))
        .withColumn("kind", narrowest_type)
    )
    counts_df = cells_df.groupBy(
        "path", "column_index", col("name").alias("column_name")
    ).agg(
        count_if(~_is_file_row()).alias("n_rows"),
        count(cell_type).alias("n_present"),
        *[
            count_if(cell_type == name).alias(f"n_{name}")
            for name in ("bigint", "double", "boolean")
        ],
    )
    n_rows = col("n_rows")
    inferred_type = (
        when(n_rows == 0, "string")
        .when(col("n_bigint") == n_rows, "bigint")
        .when(col("n_bigint") + col("n_double") == col("n_present"), "double")
        .when(col("n_boolean") == n_rows, "boolean")
        .otherwise("string")
    )
    return counts_df.select(
        "path",
        "column_index",
        "column_name",
        "n_rows",
        (n_rows - col("n_present")).alias("n_missing"),
        inferred_type.alias("inferred_type"),
        inferred_type.isin("bigint", "double").alias("is_numeric"),
    )


def infer_merged_schema(lines_df: DataFrame) -> list[CsvColumn]:
    """Merge the schemas of all files, using the narrowest common type for each column."""
    distinct_types = collect_set(when(col("n_rows") > 0, col("inferred_type")))
    types_df = (
        infer_schemas(lines_df)
        .groupBy("column_name")
        .agg(F.min("column_index"), distinct_types)
    )
    columns = []
    for heading, _, type_names in sorted(
        types_df.collect(), key=lambda row: (row[1], row[0])
    ):
        widened_type = "double" if set(type_names) == {"bigint", "double"} else "string"
        merged_type = type_names[0] if len(type_names) == 1 else widened_type
        columns.append(CsvColumn(f"column_{len(columns)}", merged_type, heading))
    return columns


def _is_file_row() -> Column:
    return col("line_no") == 0


def _is_accepted() -> Column:
    return ~_is_file_row() & col("reason").isNull()
