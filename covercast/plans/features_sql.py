"""DuckDB reference queries for the jobs in ``features``."""

from covercast.plans.preparation_sql import MERGE_FILINGS
from covercast.plans.tables_sql import (
    FEATURES,
    FILINGS,
    FILLED_COLUMNS,
    HAS_OUTCOME,
    NUMERIC_COLUMN_TYPES,
    ROWS_WITH_SPLITS,
    PREPARED,
    TEXT_COLUMNS,
    render_per_column,
)


def _vocabulary(prepared_sql: str) -> str:
    counts_sql = render_per_column(
        TEXT_COLUMNS,
        "SELECT '@' AS column_name, @ AS value, count(*) AS row_count FROM prepared GROUP BY @",
    )
    return f"""
    WITH prepared AS ({prepared_sql})
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS code FROM ({counts_sql})
    """


def _encode_sql(train_sql: str, input_sql: str) -> str:
    """Build a query that adds ``has_unseen`` and the seven encoded features to ``input_sql``, fitted on ``train_sql``."""
    vocabulary_ctes, feature_exprs = [], []
    for name in FEATURES:
        order_by = (
            f"count(*) DESC, {name}" if name in TEXT_COLUMNS else f"{name} <> 0, {name}"
        )
        codes_sql = f"SELECT {name} AS value, row_number() OVER (ORDER BY {order_by}) - 1 AS code FROM train GROUP BY {name}"
        is_categorical = (
            "true"
            if name in TEXT_COLUMNS
            else f"(SELECT count(*) <= 20 FROM {name}_codes)"
        )
        vocabulary_ctes.append(f"{name}_codes AS ({codes_sql})")
        feature_exprs.append(f"""CASE
            WHEN (SELECT count(*) = 1 FROM {name}_codes) THEN 0.5
            WHEN {is_categorical} THEN ifnull({name}_codes.code, (SELECT count(*) FROM {name}_codes))
                              / (SELECT max(code) FROM {name}_codes)
            ELSE (TRY_CAST({name} AS DOUBLE) - (SELECT min(TRY_CAST(value AS DOUBLE)) FROM {name}_codes))
                 / (SELECT max(TRY_CAST(value AS DOUBLE)) - min(TRY_CAST(value AS DOUBLE)) FROM {name}_codes)
        END::DOUBLE AS f_{name}""")
    return f"""
    WITH train AS ({train_sql}), given AS ({input_sql}), {", ".join(vocabulary_ctes)}
    SELECT given.*, {", ".join(feature_exprs)},
           {render_per_column(FEATURES, "(@_codes.code IS NULL AND (SELECT count(*) <= 20 FROM @_codes))", " OR ")} AS has_unseen
    FROM given {render_per_column(FEATURES, "LEFT JOIN @_codes ON given.@ = @_codes.value", " ")}
    WHERE EXISTS (FROM train)
    """


_TRAIN = f"SELECT * FROM ({ROWS_WITH_SPLITS}) WHERE split = 'train'"
_OUTPUTS = render_per_column(FEATURES, "f_@", ", ")
_ZERO_FILLED_COLUMNS = render_per_column(
    NUMERIC_COLUMN_TYPES,
    "CASE WHEN NOT isnan(@::DOUBLE) THEN @::DOUBLE ELSE 0 END AS @",
    ", ",
)

FIT_VOCABULARY = _vocabulary(PREPARED)

REFRESH_VOCABULARY = f"""
SELECT column_name, value, was.row_count AS old_count, was.code AS old_code,
       now.row_count AS new_count, now.code AS new_code,
       CASE WHEN was.code IS NULL THEN 'added' WHEN now.code IS NULL THEN 'removed'
            WHEN was.code = now.code THEN 'same' ELSE 'moved' END AS status
FROM ({FIT_VOCABULARY}) AS was
FULL JOIN ({_vocabulary(f"SELECT {FILLED_COLUMNS} FROM ({MERGE_FILINGS}) WHERE {HAS_OUTCOME}")}) AS now
USING (column_name, value)
"""

_STRING_INDEX = """ifnull(
    (SELECT code FROM vocabulary WHERE column_name = '@' AND value = filing.@),
    (SELECT count(*) FROM vocabulary WHERE column_name = '@')
)::DOUBLE AS @_idx"""
INDEX_STRINGS = f"""
WITH vocabulary AS ({FIT_VOCABULARY})
SELECT filing_id, {render_per_column(TEXT_COLUMNS, _STRING_INDEX, ", ")} FROM ({FILINGS}) AS filing
"""

_CATEGORIES = "(SELECT ifnull(list(@ ORDER BY @ <> 0, @), []) FROM (SELECT DISTINCT @ FROM known)) AS @_values"
_SLOT = "if(len(@_values) > 20, @, ifnull(list_position(@_values, @) - 1, len(@_values)))::DOUBLE AS v_@"
INDEX_VECTOR = f"""
WITH known AS (SELECT {_ZERO_FILLED_COLUMNS} FROM benefits)
SELECT filing_id, {render_per_column(NUMERIC_COLUMN_TYPES, _SLOT, ", ")}
FROM (SELECT filing_id, {_ZERO_FILLED_COLUMNS}, {render_per_column(NUMERIC_COLUMN_TYPES, _CATEGORIES, ", ")} FROM ({FILINGS}))
"""

_RANGE = "(SELECT {low: min(@)::DOUBLE, high: max(@)::DOUBLE} FROM benefits WHERE isfinite(@::DOUBLE)) AS @_range"
_SCALED = """CASE WHEN isfinite(@::DOUBLE) THEN
    if(@_range.low = @_range.high, 0.5, (@ - @_range.low) / (@_range.high - @_range.low))
END::DOUBLE AS s_@"""
SCALE_MIN_MAX = f"""
SELECT filing_id, {render_per_column(NUMERIC_COLUMN_TYPES, _SCALED, ", ")} FROM (SELECT *, {render_per_column(NUMERIC_COLUMN_TYPES, _RANGE, ", ")} FROM ({FILINGS}))
"""

ASSEMBLE_VECTOR = f"""
SELECT row_id, unnest([0, 1, 2, 3]) AS slot, unnest([{", ".join(NUMERIC_COLUMN_TYPES)}]) AS value
FROM (SELECT row_id, {_ZERO_FILLED_COLUMNS} FROM benefits)
"""

ENCODE_FEATURES = f"SELECT row_id, split, label, {_OUTPUTS} FROM ({_encode_sql(_TRAIN, ROWS_WITH_SPLITS)}) WHERE NOT has_unseen"

FEATURE_PIPELINE = f"""
SELECT row_id, label, has_unseen, {_OUTPUTS} FROM ({_encode_sql(_TRAIN, ROWS_WITH_SPLITS)}) WHERE split = 'test'
"""

ENCODE_FOLDS = " UNION ALL ".join(
    f"""
    SELECT row_id, fold, label, {_OUTPUTS}
    FROM ({_encode_sql(f"{_TRAIN} AND fold <> {fold}", f"{_TRAIN} AND fold = {fold}")}) WHERE NOT has_unseen"""
    for fold in range(3)
)

ENCODE_NEW_FILINGS = f"""
SELECT filing_id, row_id, has_unseen, {_OUTPUTS}
FROM ({_encode_sql(_TRAIN, f"SELECT filing_id, row_id, {FILLED_COLUMNS} FROM ({FILINGS})")})
"""

_UNSEEN = """
SELECT '@' AS feature, (SELECT count(DISTINCT @) FROM train) AS known_values,
       count(DISTINCT @) AS unseen_values, count(*) AS unseen_rows
FROM placed WHERE split = 'test' AND @ NOT IN (SELECT @ FROM train)
"""
UNSEEN_VALUE_AUDIT = f"""
WITH placed AS ({ROWS_WITH_SPLITS}), train AS ({_TRAIN})
SELECT feature, known_values, known_values <= 20 AS recoded, unseen_values, unseen_rows,
       if(known_values <= 20, unseen_rows, 0) AS dropped_rows
FROM ({render_per_column(FEATURES, _UNSEEN)})
"""
