"""Tests that queries with a SQL equivalent match the results of that SQL in DuckDB."""

import duckdb
import pytest

from covercast.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_texts
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rules, queries_sql.QUALITY_RULES),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
    ],
    ids=["quality_rules", "line_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, statement):
    documents(
        spark, [*EDGE_CASE_TEXTS * 3, *read_document_texts(sample_dir)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    result_df = query(spark, str(tmp_path))
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
