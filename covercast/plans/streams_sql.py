"""DuckDB reference queries for the output of the ``streams`` jobs after all available data is processed."""

from covercast.plans.ingestion_sql import RECORDS
from covercast.plans.metrics_sql import (
    CONFUSION_COUNTS,
    LABELLED_PREDICTIONS,
    PRECISION_RECALL_EXPRS,
    ACCURACY_EXPR,
)
from covercast.plans.preparation_sql import MERGE_FILINGS
from covercast.plans.tables_sql import (
    FEATURES,
    FILINGS,
    FILLED_COLUMNS,
    FILL_VALUES,
    HAS_OUTCOME,
    SELECTED_COLUMNS,
    LABEL,
    ROWS_WITH_SPLITS,
    render_per_column,
)

STREAM_CSV_LOAD = f"""
SELECT file_id, count(*) AS record_count, count(*) FILTER (ifnull(fields[10], ' ') = ' ') AS dropped_rows,
       count(*) FILTER (fields[10] = 'Covered') AS positives, record_count - dropped_rows - positives AS negatives
FROM ({RECORDS}) GROUP BY file_id
"""

STREAM_PREPARE = f"SELECT filing_id, row_id, {FILLED_COLUMNS}, {LABEL} AS label FROM ({FILINGS}) WHERE {HAS_OUTCOME}"

STREAM_MERGE_FILINGS = f"""
SELECT row_id, filing_id, ifnull(filings, 0) AS filing_count, {SELECTED_COLUMNS}, is_covered
FROM ({MERGE_FILINGS})
LEFT JOIN (SELECT row_id, count(DISTINCT filing_id) AS filings FROM benefit_feed GROUP BY row_id) USING (row_id)
"""

_MISSING_COUNTS = """
SELECT filed_at::DATE AS filed_on, '@' AS column_name, count(*) AS filing_count, count(*) - count(@) AS null_count,
       count(*) FILTER (@::VARCHAR IN ('', ' ')) AS blank_count
FROM filings WHERE filed_at IS NOT NULL GROUP BY filed_on
"""
STREAM_NULL_PROFILE = f"WITH filings AS ({FILINGS}) {render_per_column([*FILL_VALUES, 'is_covered'], _MISSING_COUNTS)}"

_UNSEEN = """
SELECT '@' AS feature, @::VARCHAR AS value, count(*) AS filing_count,
       min(filed_at)::DATE AS first_seen, max(filed_at)::DATE AS last_seen
FROM filings WHERE @ NOT IN (SELECT @ FROM placed WHERE split = 'train') GROUP BY @
"""
STREAM_UNSEEN_VALUES = f"""
WITH placed AS ({ROWS_WITH_SPLITS}), filings AS (SELECT filed_at, {FILLED_COLUMNS} FROM ({FILINGS})) {render_per_column(FEATURES, _UNSEEN)}
"""

STREAM_CONFUSION = f"""
SELECT *, {ACCURACY_EXPR}, {PRECISION_RECALL_EXPRS}
FROM (SELECT model_name, scored_at::DATE AS scored_on, {CONFUSION_COUNTS} FROM ({LABELLED_PREDICTIONS}) GROUP BY model_name, scored_on)
"""
