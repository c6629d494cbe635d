"""Tests that source mixing meets its targets and matches a reference weighted fair queue, regardless of partitioning."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import isnull, lit, xxhash64

from covercast.llm.mixing import MixPolicy, mix_sources, plan_mix
from tests.llm.corpus import collect_sorted_by_id, documents
from tests.support import force_shuffle_partitions

# Sorted by code point, which differs from UTF-16 order for the last two names.
SOURCES = ["", "Zoo", "big", "books", "forum", "Ａ", "😀", None]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", *("word " * rng.randint(1, 40) for _ in range(1500))]
    return documents(
        spark,
        texts,
        sources=rng.choices(SOURCES, [1, 16, 30, 12, 2, 19, 10, 7], k=len(texts)),
    )


@pytest.fixture(scope="module")
def plan(spark, docs):
    with force_shuffle_partitions(spark):
        return collect_sorted_by_id(plan_mix(docs))


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def test_targets_are_capped_redistributed_and_met_within_tolerance(plan):
    sizes = sum_by_source(plan, "size")
    sampled_sizes = sum_by_source(plan, "taken")
    targets = reference_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES) - 1
    )
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=60)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    assert [row.size for row in plan[:3]] == [0, 0, 0]


def test_mix_matches_weighted_fair_queue_prefix(docs, plan):
    hashes = dict(
        docs.select(
            "doc_id", xxhash64(lit(42), "doc_id", isnull("source"), "source", "text")
        ).collect()
    )
    weights = dict(zip(SOURCES, [5, 2, 1] * 3))
    queued_sizes = defaultdict(int)
    queue = []
    for row in sorted(plan[3:], key=lambda row: hashes[row.doc_id]) * 2:
        queued_sizes[row.source] += row.size
        queue.append(
            (queued_sizes[row.source] / weights[row.source], hashes[row.doc_id], row)
        )
    expected = []
    offset = 0
    budget = 1.5 * sum(row.size for row in plan)
    for _, _, row in sorted(queue):
        if offset + row.size / 2 <= budget:
            expected.append((offset, row.doc_id))
        offset += row.size

    mixed = mix_sources(docs.repartition(5), position="at").collect()
    assert sorted((row.at, row.doc_id) for row in mixed) == expected
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.taken // row.size for row in plan if row.taken
    }


def test_explicit_weights_with_duplicate_rows_null_ids_and_long_text(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "w " * 200_000, "unlisted"),
    ]
    ids, texts, sources = zip(*rows)
    plan = plan_mix(
        documents(spark, texts, ids, sources=sources),
        MixPolicy({"x": 1, None: 3}, max_copies=3),
    )
    assert Counter(map(tuple, plan.collect())) == {
        (1, 2, 4, 12.0, 6, "x"): 2,
        (None, 1, 1, 3.0, 3, None): 1,
        (2, 200_000, 200_000, 0.0, 0, "unlisted"): 1,
    }
