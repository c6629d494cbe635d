"""Tests that line deduplication matches an exact reference, regardless of Bloom filter saturation."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from covercast.llm import line_dedup, queries
from covercast.llm.bloom import DuplicateBloomFilter, twice_seen
from covercast.llm.line_dedup import LineDedupPolicy, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import assert_same_rows

FOOTER = "Subscribe to our newsletter"
ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 3),
    *(
        (100 + i, f"{generate_text(i, 24)}\n \t{FOOTER.upper()}\r\n{FOOTER}\nHome")
        for i in range(40)
    ),
    *((200 + i, f"{'é' * 19}\n{'é' * 20}\n{'éÉÉ'[i] * 30}\n") for i in range(3)),
    *[(300, f"{generate_text(300, 12)}\n{generate_text(300, 12)}")] * 3,
    (301, generate_text(300, 12)),
    (60, FOOTER),
    (60, f"Another text under the same id\n{FOOTER}"),
    *[(62, f"A repeated row that loses lines\n{FOOTER}\n{FOOTER}")] * 3,
    *[(None, f"{FOOTER}\nNo id")] * 2,
    (61, f"{generate_text(61, 60_000)}\n" + f"{FOOTER}\n" * 5000),
]


def reference_dedup(rows, policy=LineDedupPolicy()):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            if doc_id is not None and len(key) >= policy.min_chars:
                doc_ids_by_key[key].add(doc_id)
    select_id = max if policy.newest_first else min
    canonical_ids = {
        key: select_id(ids)
        for key, ids in doc_ids_by_key.items()
        if len(ids) >= policy.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture
def docs(spark):
    return documents(spark, [text for _, text in ROWS], [doc_id for doc_id, _ in ROWS])


@pytest.mark.parametrize(
    "policy",
    [
        LineDedupPolicy(),
        LineDedupPolicy(min_chars=4, min_documents=2, newest_first=False),
    ],
)
def test_dedup_matches_reference(docs, policy, many_partitions):
    assert_same_rows(dedup_lines(docs, policy).collect(), reference_dedup(ROWS, policy))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_dedup_with_skewed_keys_matches_reference(docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "CROWDED_HOLDERS", 3)
    monkeypatch.setattr("covercast.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    assert_same_rows(dedup_lines(docs).collect(), reference_dedup(ROWS))


def test_saturated_bloom_filter_does_not_change_result(docs, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "twice_seen",
        lambda *_: DuplicateBloomFilter(1, np.full((1, 2**15), 255, np.uint8)),
    )
    assert_same_rows(dedup_lines(docs).collect(), reference_dedup(ROWS))


@pytest.mark.parametrize(("max_bytes", "false_share"), [(2**26, 0.01), (2**16, 0.03)])
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, max_bytes, false_share
):
    # The first 5,000 values are duplicated across tasks, and the next 100 within a single task.
    value = expr(
        "CASE WHEN id >= 200000 THEN id - 200000 WHEN id BETWEEN 5100 AND 5199 THEN id - 100 ELSE id END"
    )
    df = spark.range(0, 205_000, numPartitions=5).select(xxhash64(value))
    bloom_filter = twice_seen(
        df,
        lambda batches: (b[0].to_numpy().view("uint64") for b in batches),
        205_000,
        max_bytes,
    )
    is_candidate = bloom_filter.suspects(df.toArrow()[0].to_numpy().view(np.uint64))
    assert bloom_filter.rows.nbytes <= max_bytes
    assert is_candidate[:5200].all() and is_candidate[5200:200_000].mean() < false_share


def test_query_hashes_deduplicated_text(spark, sample_dir):
    expected = [
        (
            doc_id,
            num_lines,
            num_dropped,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, num_lines, num_dropped in reference_dedup(
            list(enumerate(read_document_texts(sample_dir)))
        )
    ]
    assert (
        list(map(tuple, collect_sorted_by_id(queries.line_dedup(spark, sample_dir))))
        == expected
    )
