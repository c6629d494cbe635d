"""DuckDB reference queries for the exact (non-approximate) jobs in ``profiles``."""

from covercast.plans.tables_sql import (
    FEATURES,
    FIELDS,
    FILINGS,
    FILLED_COLUMNS,
    FILL_VALUES,
    HAS_OUTCOME,
    NUMERIC_COLUMN_TYPES,
    ROWS_WITH_SPLITS,
    PREPARED,
    TEXT_COLUMNS,
    render_per_column,
)

NULL_COUNT = "SELECT count(*) - count(is_covered) AS null_count FROM benefits"

NULL_PROFILE = f"SELECT {render_per_column(['row_id', *FIELDS], 'count(*) - count(@) AS @', ', ')} FROM benefits"

COLUMN_MAX = f"""
SELECT {render_per_column(["is_ehb", "quant_limit_on_svc", "exclusions", "ehb_var_reason"], "max(@) AS @", ", ")}
FROM benefits WHERE {HAS_OUTCOME}
"""

_DESCRIBE_NUMBER = """
SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS stddev,
       min(@)::DOUBLE AS min_number, max(@)::DOUBLE AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM benefits WHERE isfinite(@::DOUBLE)
"""
_DESCRIBE_TEXT = r"""
SELECT '@', count(@), avg(number), stddev_samp(number), NULL, NULL, min(@), max(@)
FROM (SELECT @, CASE WHEN regexp_full_match(@, '-?[0-9]{1,15}(\.[0-9]+)?') THEN @::DOUBLE END AS number FROM benefits)
"""
DESCRIBE_COLUMNS = f"""
{render_per_column(NUMERIC_COLUMN_TYPES, _DESCRIBE_NUMBER)} UNION ALL {render_per_column([name for name in FIELDS if name not in NUMERIC_COLUMN_TYPES], _DESCRIBE_TEXT)}
"""

DISTINCT_COUNTS = f"""
WITH prepared AS ({PREPARED})
{render_per_column(TEXT_COLUMNS, "SELECT '@' AS column_name, count(DISTINCT @) AS distinct_count FROM prepared")}
"""

ROW_COUNTS = f"""
SELECT subset, count(label) AS row_count, count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate
FROM (VALUES ('train'), ('test'), ('fold_0'), ('fold_1'), ('fold_2')) AS subsets(subset)
LEFT JOIN ({ROWS_WITH_SPLITS}) ON subset = split OR subset = 'fold_' || fold
GROUP BY subset
"""

LABEL_AUDIT = f"""
SELECT is_covered, count(*) AS row_count,
       CASE WHEN is_covered = 'Covered' THEN 'positive' WHEN {HAS_OUTCOME} THEN 'negative' ELSE 'dropped' END
           AS outcome,
       outcome = 'negative' AND translate(
           trim(is_covered, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'COVERD', 'coverd'
       ) IN ('', 'covered') AS suspect
FROM benefits GROUP BY is_covered
"""

FILL_AUDIT = (
    f"WITH labelled AS (SELECT * FROM benefits WHERE {HAS_OUTCOME}) "
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, (SELECT count(*) FROM labelled WHERE {name} IS NULL) AS null_count,
           fill_value, (SELECT count(*) FROM labelled WHERE {name} = fill_value) AS fill_count,
           max_value, (SELECT count(*) FROM labelled WHERE {name} = max_value) AS max_count,
           mode_value, (SELECT count(*) FROM labelled WHERE {name} = mode_value) AS mode_count
    FROM (
        SELECT {FILL_VALUES[name]} AS fill_value, (SELECT max({name}) FROM labelled) AS max_value,
               (SELECT {name} FROM labelled GROUP BY 1 ORDER BY count({name}) DESC, 1 LIMIT 1) AS mode_value
    )""" for name in TEXT_COLUMNS)
)

CLEANING_BY_ISSUER = f"""
SELECT issuer_id, count(*) AS row_count, count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (kept AND gaps > 0) AS filled_rows, ifnull(sum(gaps) FILTER (kept), 0)::BIGINT AS filled_values,
       (row_count - dropped_rows - filled_rows) / row_count AS intact_share
FROM (
    SELECT issuer_id, ifnull({HAS_OUTCOME}, false) AS kept, {render_per_column(FEATURES, "(@ IS NULL)::INTEGER", " + ")} AS gaps
    FROM benefits
)
GROUP BY issuer_id
"""

_COVERAGE = """
SELECT '@' AS feature, @::VARCHAR AS value, count(*) AS row_count, sum(label)::BIGINT AS covered_rows,
       avg(label) AS coverage_rate
FROM prepared GROUP BY @
"""
COVERAGE_BY_FEATURE = (
    f"WITH prepared AS ({PREPARED}) {render_per_column(FEATURES, _COVERAGE)}"
)

DENTAL_RATES_BY_STATE = f"""
SELECT ifnull(state_code, '') AS state_code, ifnull(business_year, 0) AS business_year, count(*) AS row_count,
       count(*) FILTER (is_covered = 'Covered') AS covered_rows, covered_rows / row_count AS coverage_rate,
       count(DISTINCT plan_id) AS plan_count, count(DISTINCT plan_id) FILTER (is_covered = 'Covered') AS covering_plans
FROM benefits
WHERE {HAS_OUTCOME} AND regexp_matches(benefit_name, '(^|[^A-Za-z])[Dd][Ee][Nn][Tt][Aa][Ll]($|[^A-Za-z])')
GROUP BY 1, 2
"""

FEATURE_DRIFT = f"""
WITH filed AS (
    SELECT date_trunc('week', filed_at)::DATE AS week_start, {FILLED_COLUMNS},
           count(*) OVER (PARTITION BY date_trunc('week', filed_at)) AS filing_count
    FROM ({FILINGS})
), training AS (SELECT *, count(*) OVER () AS training_count FROM ({ROWS_WITH_SPLITS}) WHERE split = 'train'
), both_sides AS (
    SELECT *, 1 / filing_count AS share FROM filed
    UNION ALL BY NAME
    SELECT *, -1 / training_count AS share FROM training, (SELECT DISTINCT week_start, filing_count FROM filed)
), shifts AS (
    {render_per_column(FEATURES, "SELECT week_start, '@' AS feature, filing_count, sum(share) AS shift FROM both_sides "
                    "GROUP BY week_start, filing_count, @")}
)
SELECT week_start, feature, filing_count, CASE WHEN EXISTS (FROM training) THEN sum(abs(shift)) / 2 END AS distance
FROM shifts GROUP BY week_start, feature, filing_count
"""
