"""DuckDB reference queries for the jobs in ``ingestion``."""

from covercast.plans.tables_sql import (
    FIELDS,
    FILLED_COLUMNS,
    FILL_VALUES,
    HAS_OUTCOME,
    LABEL,
    NUMERIC_COLUMN_TYPES,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PLAIN_DECIMAL = r"-?[0-9]{1,15}(\.[0-9]+)?"


def _cast_sql(name: str) -> str:
    field_expr = f"fields[{FIELDS.index(name) + 1}]"
    if name not in NUMERIC_COLUMN_TYPES:
        return field_expr
    pattern = _DECIMAL if NUMERIC_COLUMN_TYPES[name] == "DOUBLE" else _INTEGER
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN TRY_CAST({field_expr} AS {NUMERIC_COLUMN_TYPES[name]}) END"


def _type_mismatch_sql(name: str) -> str:
    return (
        f"(fields[{FIELDS.index(name) + 1}] IS NOT NULL AND {_cast_sql(name)} IS NULL)"
    )


def _infer_type_sql(field_expr: str) -> str:
    def all_match_sql(condition: str) -> str:
        return f"bool_and({condition}) FILTER ({field_expr} IS NOT NULL)"

    is_integer = f"regexp_full_match({field_expr}, '{_INTEGER}')"
    return f"""CASE
        WHEN {all_match_sql(f"{is_integer} AND TRY_CAST({field_expr} AS INTEGER) IS NOT NULL")} THEN 'int'
        WHEN {all_match_sql(f"{is_integer} AND TRY_CAST({field_expr} AS BIGINT) IS NOT NULL")} THEN 'bigint'
        WHEN {all_match_sql(f"regexp_full_match({field_expr}, '{_DECIMAL}')")} THEN 'double'
        ELSE 'string' END"""


def _profile_sql(name: str) -> str:
    numeric_expr = f"CASE WHEN regexp_full_match({name}, '{_PLAIN_DECIMAL}') THEN {name}::DOUBLE END"
    numeric_expr = (
        name if name in NUMERIC_COLUMN_TYPES or name == "label" else numeric_expr
    )
    raw_column, unfilled_expr = (
        ("is_covered", "NULL") if name == "label" else (name, name)
    )
    return f"""
    SELECT '{name}' AS column_name,
           (SELECT count(*) - count({raw_column}) FROM scanned) AS nulls_read,
           (SELECT max({unfilled_expr}) FROM scanned WHERE {HAS_OUTCOME})::VARCHAR AS max_unfilled,
           count(*) - count({name}) AS nulls_left, count({name}) AS value_count,
           count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
           avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev
    FROM prepared"""


_SPLIT = f"""
SELECT *, [
    nullif(CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(record_text || ',', '({_FIELD}),', 1)
] AS fields
FROM benefit_csv
"""
RECORDS = f"SELECT * FROM ({_SPLIT}) WHERE record_no > 0 AND record_text <> ''"

SCAN_CSV = f"SELECT {', '.join(f'{_cast_sql(name)} AS {name}' for name in FIELDS)} FROM ({RECORDS})"

PREPARE_CSV = (
    f"SELECT {FILLED_COLUMNS}, {LABEL} AS label FROM ({SCAN_CSV}) WHERE {HAS_OUTCOME}"
)

PROFILE_CSV = f"""
WITH scanned AS ({SCAN_CSV}), prepared AS ({PREPARE_CSV})
{" UNION ALL ".join(_profile_sql(name) for name in [*FILL_VALUES, "label"])}
"""

INFER_SCHEMA = f"""
WITH header AS (SELECT fields FROM ({_SPLIT}) WHERE record_no = 0 ORDER BY file_id LIMIT 1),
cells AS (SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS cell FROM ({RECORDS}))
SELECT place::INTEGER AS "position", (SELECT fields FROM header)[place] AS column_name,
       {_infer_type_sql("cell")} AS data_type, true AS nullable
FROM range(1, 16) AS places(place) LEFT JOIN cells USING (place)
GROUP BY place
"""

CHECK_CSV_TYPES = f"WITH records AS ({RECORDS}) " + " UNION ALL ".join(f"""
    SELECT file_id, '{name}' AS column_name, {_infer_type_sql(f"fields[{FIELDS.index(name) + 1}]")} AS inferred_type,
           count(fields[{FIELDS.index(name) + 1}]) AS value_count, count(*) FILTER ({_type_mismatch_sql(name)}) AS misfit_count,
           min(record_no) FILTER ({_type_mismatch_sql(name)}) AS first_misfit
    FROM records GROUP BY file_id""" for name in NUMERIC_COLUMN_TYPES)

VALIDATE_CSV = f"""
SELECT file_id, record_no,
       CASE WHEN record_text = '' THEN 'empty'
            WHEN NOT regexp_full_match(record_text || ',', '(({_FIELD}),)+') THEN 'bad_quotes'
            WHEN len(fields) < 15 THEN 'too_few_fields'
            WHEN len(fields) > 15 THEN 'too_many_fields'
            WHEN {" OR ".join(_type_mismatch_sql(name) for name in NUMERIC_COLUMN_TYPES)} THEN 'bad_number' END AS reason,
       record_text
FROM ({_SPLIT})
WHERE record_no > 0 AND reason IS NOT NULL
"""
