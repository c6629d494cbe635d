"""End-to-end pipeline tests, plus edge-case and empty-input tests for each stage and query."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from covercast.llm import queries
from covercast.llm.__main__ import main
from covercast.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

PER_DOCUMENT_QUERIES = [
    queries.license_scan,
    queries.simhash_groups,
    queries.pii_pseudonyms,
    queries.token_counts,
    queries.quality_rules,
    queries.line_dedup,
    queries.source_mix,
    queries.language_id,
    queries.bpe_round_trip,
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(100, generate_text(1), "de", "books", 1)] * 2,
    *((doc_id, generate_text(2), None, None, None) for doc_id in range(101, 105)),
    (None, generate_text(3), "fr", "web", 5),
    (None, None, None, None, None),
    (105, generate_text(4, 40_000), "en", "web", 7),
]


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def folder_and_rows(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(table(spark, SCHEMA, request.param)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir), request.param


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES, ids=lambda query: query.__name__
)
def test_query_returns_one_row_per_input_row(spark, folder_and_rows, query):
    data_dir, input_rows = folder_and_rows
    assert Counter(row.doc_id for row in query(spark, data_dir).collect()) == Counter(
        row[0] for row in input_rows
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=list(dict(corpus_pipeline.STAGES))
)
def test_stage_preserves_extra_columns(spark, folder_and_rows, name, stage):
    data_dir, input_rows = folder_and_rows
    docs = queries.documents(spark, data_dir)
    result_df = stage(spark, docs, data_dir)
    output_rows = result_df.collect()
    assert {row.doc_id for row in output_rows} >= ({100, 105} if input_rows else set())
    assert {row.doc_id for row in output_rows} <= {row[0] for row in input_rows}
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[column] == "extra"
            for row in output_rows
            for column in CONFLICTING_COLUMNS
        )


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    footer = "Subscribe to our weekly newsletter"
    long_text = generate_text(100, 4000)
    clean_texts = [generate_text(seed) for seed in range(20)]
    # Synthetic low-quality texts.
    rejected_texts = [
        "too short",
        None,
        "buy pills now " * 40,
        f"{generate_text(50).replace(' ', '$$$ ')}\n{footer}",
    ]
    near_duplicates = [
        long_text.replace("\n", " "),
        long_text.replace("\n", " ") + " more",
    ]
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        *near_duplicates,
        *rejected_texts,
    ]
    data_dir = str(tmp_path)
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")

    rows = corpus_pipeline.run(spark, data_dir).collect()
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    )
    expected_texts = [*clean_texts[:-1], texts[19], near_duplicates[0]]
    expected = {
        doc_id: reference_tokenizer.encode(text).ids
        for doc_id, text in enumerate(expected_texts)
    }
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}


def test_cli_lists_queries_and_writes_output(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "150% of the corpus" in " ".join(capsys.readouterr().out.split())
    main(["license_scan", "--data", small_dir, "--output", f"{tmp_path}/licenses"])
    assert (
        spark.read.parquet(f"{tmp_path}/licenses").count()
        == queries.documents(spark, small_dir).count()
    )
