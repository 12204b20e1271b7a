"""Reference SQL for the queries on data files."""

from coppice.functions.csv_fields import NULL_MARKERS
from coppice.tasks import FLOWER, FRAUD, Task

_CELLS_CTE = rf"""
files AS (
    SELECT path, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n')
        IF line <> ''
    ] AS lines
    FROM data_files WHERE ends_with(path, '.csv')
),
split AS (
    SELECT path, line_no, [
        if(
            starts_with(field, '"'),
            replace(regexp_extract(field, '^"(([^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"([^"]|"")*"?', ''),
            field
        )
        FOR field IN regexp_extract_all(',' || line, ',(("([^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM (SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files)
),
headings AS (
    SELECT
        path, len(fields) AS width, generate_subscripts(fields, 1) AS place,
        unnest(fields) AS heading
    FROM split WHERE line_no = 1
),
cells AS (
    SELECT
        path, line_no, place, heading, len(fields) > width AS is_overlong,
        CASE WHEN fields[place] NOT IN {NULL_MARKERS} THEN fields[place] END AS as_string,
        CASE WHEN regexp_full_match(as_string, '[+-]?[0-9]+')
            THEN try_cast(as_string AS BIGINT) END AS as_bigint,
        try_cast(as_bigint AS INT) AS as_int,
        CASE WHEN regexp_full_match(as_string, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(as_string AS DOUBLE))
            THEN try_cast(as_string AS DOUBLE) END AS as_double
    FROM split JOIN headings USING (path) WHERE line_no > 1
)"""

_PINS_CTE = """
pins AS (
    SELECT * FROM file_pins
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY pinned_at DESC, pin_id DESC) = 1
),
compared AS (
    SELECT path, pin_id, md5(content) AS checksum, strlen(content) AS n_bytes, CASE
        WHEN pin_id IS NULL THEN 'new'
        WHEN content IS NULL THEN 'missing'
        WHEN checksum = lower(pins.md5) AND coalesce(size, n_bytes) = n_bytes THEN 'ok'
        ELSE 'changed'
    END AS status
    FROM data_files FULL JOIN pins USING (path)
)"""


def build_csv_load_ctes(task: Task) -> str:
    """Build the `files`, `loadable` and `loaded` CTEs for a task's CSV files."""
    column_exprs = ", ".join(
        f"max(as_{column.type}) FILTER (heading = '{column.heading}') AS {column.name}"
        for column in task.csv_columns
    )
    type_mismatch = " OR ".join(
        f"heading = '{column.heading}' AND as_{column.type} IS NULL"
        for column in task.csv_columns
    )
    return f"""{_CELLS_CTE},
wanted AS (
    SELECT path, min(place) AS place FROM headings
    WHERE starts_with(path, '{task.csv_prefix}')
        AND heading IN {tuple(column.heading for column in task.csv_columns)}
    GROUP BY path, heading
),
loadable AS (SELECT path FROM wanted GROUP BY path HAVING count(*) = {len(task.csv_columns)}),
loaded AS (
    SELECT path, {column_exprs}
    FROM cells JOIN wanted USING (path, place) JOIN loadable USING (path)
    GROUP BY path, line_no
    HAVING NOT bool_or(is_overlong OR as_string IS NOT NULL AND ({type_mismatch}))
)"""


TRANSACTION_FILE_ROWS = f"WITH {build_csv_load_ctes(FRAUD)} SELECT * FROM loaded"

FLOWER_FILE_ROWS = f"WITH {build_csv_load_ctes(FLOWER)} SELECT * FROM loaded"

FILE_SCHEMAS = f"""
WITH {_CELLS_CTE}
SELECT
    path, (place - 1)::INT AS column_index, heading AS column_name,
    count(line_no) AS n_rows, count(line_no) - count(as_string) AS n_missing,
    CASE
        WHEN n_rows = 0 THEN 'string'
        WHEN count(as_bigint) = n_rows THEN 'bigint'
        WHEN count(as_double) + n_missing = n_rows THEN 'double'
        WHEN count(*) FILTER (lower(as_string) IN ('true', 'false')) = n_rows THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    inferred_type IN ('bigint', 'double') AS is_numeric
FROM headings LEFT JOIN cells USING (path, place, heading)
GROUP BY path, place, heading
"""

MANIFEST = "SELECT path, md5(content) AS md5, strlen(content) AS size FROM data_files"

PIN_STATUSES = (
    f"WITH {_PINS_CTE} SELECT path, pin_id, n_bytes AS size, status FROM compared"
)

NEW_PINS = f"""
WITH {_PINS_CTE}
SELECT path, checksum AS md5, n_bytes AS size, 'md5' AS hash, pin_id AS replaces_pin_id
FROM compared WHERE status IN ('new', 'changed')
"""
