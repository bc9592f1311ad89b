"""DuckDB SQL equivalents of the ``ingestion`` jobs, defined over the input tables."""

from stayscope.schema import EMPLOYEE_COLUMNS, EMPLOYEE_TYPES

_COLUMN_NAMES = list(EMPLOYEE_COLUMNS)
_NUMERIC_COLUMN_NAMES = [
    name for name, dtype in EMPLOYEE_TYPES.items() if dtype == "bigint"
]
_COLUMNS = ", ".join(_COLUMN_NAMES)
_QUOTED = '"((?:[^"]|"")*)"'
_FIELD = f'(?:{_QUOTED})?(?:[^",][^,]*)?'


def _split_fields_sql(record: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({record}, '{_FIELD}(?:,{_FIELD})*') THEN [
        replace(regexp_extract(f, '^{_QUOTED}', 1), '""', '"')
            || regexp_replace(f, '^{_QUOTED}', '')
        FOR f IN regexp_extract_all(',' || {record}, ',({_FIELD})', 1)
    ] END"""


_HEADERS = f"""
SELECT *, [name FOR name IN {_COLUMN_NAMES} IF NOT list_contains(names, name)] AS absent
FROM (
    SELECT *, coalesce({_split_fields_sql("header_line")}, string_split(header_line, ','), []) AS names
    FROM extract_files
)"""

_SPLIT_LINES = f"""
SELECT *, {_split_fields_sql("line_text")} AS fields
FROM extract_lines LEFT JOIN ({_HEADERS}) USING (file_id)
WHERE line_text <> ''"""

_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(fields[list_position(names, '{name}')] AS {dtype}) END"
    f" AS {name}"
    for name, dtype in EMPLOYEE_TYPES.items()
)

LOAD_EMPLOYEE_EXTRACTS_SQL = f"""
SELECT file_id, line_no, status, {_TYPED_FIELDS}
FROM (
    SELECT *, CASE
        WHEN absent IS NULL OR len(absent) > 0 THEN 'missing_columns'
        WHEN fields IS NULL OR len(fields) <> len(names) THEN 'bad_shape'
        WHEN list_contains([fields[list_position(names, n)] FOR n IN {_COLUMN_NAMES}], '')
            THEN 'missing_value'
        WHEN list_bool_or([
            NOT regexp_full_match(f, '-?[0-9]+') OR try_cast(f AS BIGINT) IS NULL
            FOR f IN [fields[list_position(names, n)] FOR n IN {_NUMERIC_COLUMN_NAMES}]
        ]) THEN 'bad_number'
        WHEN fields[list_position(names, 'attrition')] NOT IN ('Yes', 'No') THEN 'bad_target'
        ELSE 'ok' END AS status
    FROM ({_SPLIT_LINES})
)"""

VALIDATE_EXTRACT_FILES_SQL = f"""
WITH per_file AS (
    SELECT file_id, count(*) AS n_lines,
        bool_or(fields IS NULL OR len(fields) <> 26) AS misshapen,
        bool_or(list_contains(fields, '')) AS gaps,
        list_sort(list(DISTINCT fields[list_position(names, 'attrition')])) AS labels
    FROM ({_SPLIT_LINES}) GROUP BY file_id
)
SELECT file_id, coalesce(n_lines, 0) AS n_rows, len(names)::INT AS n_columns,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    CASE WHEN len(absent) > 0 THEN 'columns'
         WHEN n_columns <> 26 OR n_rows <> expected_rows OR misshapen THEN 'shape'
         WHEN gaps THEN 'nulls'
         WHEN labels IS DISTINCT FROM ['No', 'Yes'] THEN 'target' END AS failed_check,
    failed_check IS NULL AS passed
FROM ({_HEADERS}) LEFT JOIN per_file USING (file_id)"""

UPSERT_EMPLOYEE_SNAPSHOT_SQL = f"""
WITH delivered AS (
    SELECT {_COLUMNS}, file_id AS source_file_id
    FROM ({LOAD_EMPLOYEE_EXTRACTS_SQL}) JOIN extract_files USING (file_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT d.*, CASE
    WHEN e.employee_id IS NULL THEN 'inserted'
    WHEN {" OR ".join(f"d.{name} IS DISTINCT FROM e.{name}" for name in _COLUMN_NAMES)} THEN 'updated'
    ELSE 'unchanged' END AS change
FROM delivered d LEFT JOIN employees e ON d.employee_id = e.employee_id
UNION ALL
SELECT *, NULL, 'unchanged' FROM employees ANTI JOIN delivered USING (employee_id)"""

EMPLOYEE_CSV_ROUND_TRIP_SQL = f"SELECT {_COLUMNS} FROM employees"
