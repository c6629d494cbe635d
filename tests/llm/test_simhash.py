"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64_intdigest

from covercast.llm import gray_index, queries, simhash
from covercast.llm.components import connected_components
from covercast.operators.salting import with_group_minimum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_document_texts,
)
from tests.support import get_physical_plan, table, disable_skew_mitigation


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    unsigned = np.asarray(fingerprints).view(np.uint64)
    return np.argwhere(
        np.tril(
            np.bitwise_count(unsigned[:, np.newaxis] ^ unsigned) <= max_distance, -1
        )
    ).tolist()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in nodes]


def generate_clustered_fingerprints(count, seed=1):
    """Generate distinct signed fingerprints, about half of them clustered around one centre."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(count)
    )
    fingerprints = {
        rng.choice([centres[2], rng.choice(centres)]) ^ mask for mask in flip_masks
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_simhash_groups_match_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 70_000),
        "a b c d e",
        "A  b\nc d E",
        *read_document_texts(sample_dir),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    rows = collect_sorted_by_id(queries.simhash_groups(spark, str(tmp_path)))
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == reference_connected_components(
        range(len(texts)), find_pairs_within_distance(expected, 4)
    )


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_gray_forest_search_matches_brute_force(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "SEARCHED_AT_ONCE", 500)
    fingerprints = generate_clustered_fingerprints(700)
    indices = np.arange(len(fingerprints))
    matches = gray_index.GrayForest(fingerprints, np.array([len(fingerprints)])).search(
        fingerprints, indices * 0, indices, distance
    )
    assert sorted(
        np.hstack([np.stack(pair) for pair in matches]).T.tolist()
    ) == find_pairs_within_distance(fingerprints, distance)


def test_splitting_skewed_bucket_preserves_connected_components(spark, many_partitions):
    fingerprints = generate_clustered_fingerprints(1500)
    edges = gray_index.find_near_duplicate_edges(
        table(spark, "fingerprint long", zip(fingerprints.tolist())), 4, run_length=5
    ).collect()
    expected = fingerprints[find_pairs_within_distance(fingerprints, 4)].tolist()
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(fingerprints.tolist(), expected)


@pytest.mark.parametrize(("count", "tables"), [(10**3, 5), (10**8, 15), (10**11, 35)])
def test_blocking_masks_cover_hamming_distance_four(count, tables):
    masks = gray_index.build_blocking_masks(count, 4)
    assert len(masks) == tables
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(0, 64, 3), 4)
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks = np.array([*range(9), 2**40, 2**63, 2**64 - 1], np.uint64)
    codes_df = table(
        spark, "fingerprint long", zip((ranks ^ (ranks >> 1)).view(np.int64).tolist())
    )
    assert [
        row.rank + 2**63 for row in gray_index.with_gray_rank(codes_df).collect()
    ] == ranks.tolist()


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, many_partitions
):
    nodes = random.Random(2).sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:500]),
        nodes[510:512],
    ]
    edges_df = table(
        spark, "node long, root long", [sorted(edge, reverse=True) for edge in edges]
    )
    expected = {
        (node, root)
        for node, root in zip(nodes, reference_connected_components(nodes, edges))
        if node != root
    }
    assert sorted(
        map(tuple, connected_components(edges_df.repartition(4)).collect())
    ) == sorted(expected)


def test_group_minimum_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8000).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    with disable_skew_mitigation(spark):
        rows = (
            with_group_minimum(skewed_df, "key", "id", "least")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert {row.least for row in rows if row.key == -1} == {1}
    assert len({row.task for row in rows if row.key == -1}) >= 4


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
        (None, generate_text(2)),
        (None, generate_text(3)),
    ]
    rows += [
        (7, generate_text(4)),
        (7, generate_text(5)),
        (8, None),
        (9, " "),
        *((doc_id, generate_text(6)) for doc_id in range(10, 400)),
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    with disable_skew_mitigation(spark):
        assert "Exchange" not in get_physical_plan(deduped_df).split("LeftSemi")[0]
    expected = [rows[i] for i in (1, 4, 5, 6, 7, 8, 10)]
    assert sorted(
        ((row.doc_id, row.text) for row in deduped_df.collect()), key=repr
    ) == sorted(expected, key=repr)


def test_deduplication_is_deterministic_and_aggregates_before_shuffle(spark):
    sources = [f"crawl {i:03}" for i in reversed(range(300))]
    for num_partitions in (1, 7):
        docs_df = documents(
            spark,
            [generate_text(1)] * 300,
            [None] * 300,
            sources=sources,
            partitions=num_partitions,
        )
        deduped_df = simhash.drop_near_duplicates(docs_df)
        assert [row.source for row in deduped_df.collect()] == ["crawl 000"]
    assert "partial_min_by" in get_physical_plan(deduped_df)
