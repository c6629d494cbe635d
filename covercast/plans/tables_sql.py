"""SQL fragments shared by the DuckDB reference queries. Each table is registered as a view of the same name.

The study's columns and constants are duplicated on purpose, so that errors in the Spark definitions are caught.
"""

FEATURES = (
    "state_code",
    "business_year",
    "issuer_id",
    "source_name",
    "is_ehb",
    "quant_limit_on_svc",
    "ehb_var_reason",
)
TEXT_COLUMNS = (
    "state_code",
    "source_name",
    "is_ehb",
    "quant_limit_on_svc",
    "exclusions",
    "ehb_var_reason",
)
NUMERIC_COLUMN_TYPES = {
    "business_year": "INTEGER",
    "issuer_id": "BIGINT",
    "limit_qty": "INTEGER",
    "coinsurance": "DOUBLE",
}
FIELDS = (
    *(
        "business_year",
        "state_code",
        "issuer_id",
        "source_name",
        "plan_id",
        "benefit_name",
        "copay",
        "coinsurance",
    ),
    *(
        "is_ehb",
        "is_covered",
        "quant_limit_on_svc",
        "limit_qty",
        "exclusions",
        "ehb_var_reason",
        "explanation",
    ),
)
# Null fill value for each selected column, as a SQL literal.
FILL_VALUES = {
    "business_year": "0",
    "state_code": "''",
    "issuer_id": "0",
    "source_name": "''",
    "is_ehb": "'Yes'",
    "quant_limit_on_svc": "'Yes'",
    "exclusions": "'in vitro fertilization and artificial insemination'",
    "ehb_var_reason": "'Using Alternate Benchmark'",
}

SELECTED_COLUMNS = ", ".join(FILL_VALUES)
FILLED_COLUMNS = ", ".join(
    f"coalesce({name}, {fill}) AS {name}" for name, fill in FILL_VALUES.items()
)
HAS_OUTCOME = "is_covered NOT IN ('', ' ')"
LABEL = "(is_covered = 'Covered')::INTEGER"


def render_per_column(cols, template: str, separator: str = " UNION ALL ") -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in cols)


def hash_sql(salt: str) -> str:
    """Return SQL for the salted 32-bit hash of ``row_id`` used to assign splits and folds."""
    return f"('0x' || substr(md5('{salt}:42:' || row_id), 1, 8))::BIGINT"


PREPARED = f"SELECT row_id, {FILLED_COLUMNS}, {LABEL} AS label FROM benefits WHERE {HAS_OUTCOME}"

ROWS_WITH_SPLITS = f"""
SELECT *, CASE WHEN split = 'train' THEN {hash_sql("fold")} % 3 END::INTEGER AS fold
FROM (SELECT *, CASE WHEN {hash_sql("split")} % 10000 < 7000 THEN 'train' ELSE 'test' END AS split FROM ({PREPARED}))
"""

FILINGS = "SELECT DISTINCT * FROM benefit_feed"
