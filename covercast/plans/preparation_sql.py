"""DuckDB reference queries for the jobs in ``preparation``."""

from covercast.plans.tables_sql import (
    FILLED_COLUMNS,
    HAS_OUTCOME,
    SELECTED_COLUMNS,
    LABEL,
    ROWS_WITH_SPLITS,
    PREPARED,
    render_per_column,
)

SELECT_COLUMNS = f"SELECT row_id, {SELECTED_COLUMNS}, is_covered FROM benefits"

RENAME_COLUMNS = f"SELECT row_id, {SELECTED_COLUMNS}, is_covered AS label FROM benefits"

FILTER_ROWS = f"{SELECT_COLUMNS} WHERE is_ehb = 'Yes' AND is_covered = 'Not Covered'"

BLANK_TO_NULL = f"SELECT row_id, {SELECTED_COLUMNS}, nullif(nullif(is_covered, ''), ' ') AS is_covered FROM benefits"

FILL_CONSTANTS = f"SELECT row_id, {FILLED_COLUMNS}, is_covered FROM benefits"

BINARIZE_LABEL = (
    f"SELECT row_id, is_covered, {LABEL} AS label FROM benefits WHERE {HAS_OUTCOME}"
)

PREPARE_BENEFITS = PREPARED

PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS "position", * FROM ({PREPARED}) ORDER BY row_id LIMIT 20
"""

DROP_MISSING = f"""
SELECT row_id, business_year, state_code, issuer_id, source_name, is_ehb, quant_limit_on_svc,
       nullif(nullif(exclusions, ''), ' ') AS exclusions, ehb_var_reason, coinsurance, is_covered
FROM benefits
WHERE business_year IS NOT NULL AND issuer_id IS NOT NULL AND NOT isnan(coinsurance) AND {HAS_OUTCOME}
  AND {render_per_column(["state_code", "source_name", "is_ehb", "quant_limit_on_svc"], "@ NOT IN ('', ' ')", " AND ")}
  AND ehb_var_reason NOT IN ('', ' ')
"""

IMPUTE_MAX = f"""
SELECT row_id,
       {render_per_column(["is_ehb", "quant_limit_on_svc", "exclusions", "ehb_var_reason"], "ifnull(@, max(@) OVER ()) AS @", ", ")}
FROM benefits WHERE {HAS_OUTCOME}
"""

SPLIT_ROWS = f"SELECT row_id, split, fold FROM ({ROWS_WITH_SPLITS})"

MERGE_FILINGS = f"""
SELECT row_id, filing_id, {SELECTED_COLUMNS}, is_covered
FROM (SELECT * FROM benefit_feed UNION ALL BY NAME SELECT * FROM benefits)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY filed_at DESC NULLS LAST, filing_id DESC NULLS LAST) = 1
"""
