"""Tests for one-bit quantization error bounds and nearest-neighbour recall against brute-force search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covercast.llm import neighbours, queries
from covercast.llm.neighbours import (
    IndexShard,
    VectorIndex,
    add_vectors,
    build_index,
    find_nearest_neighbours,
)
from tests.support import table

SCHEMA = "vec_id long, embedding array<float>"


def create_embeddings_df(spark, matrix):
    return table(spark, SCHEMA, enumerate(matrix.tolist())).repartition(3)


def recall(result_df, matrix, query_ids, k):
    scores = matrix[query_ids].astype(float) @ matrix.astype(float).T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    expected = {
        (query, vec_id)
        for query, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, stable=True)[:k]
    }
    rows = sorted(result_df.collect())
    assert [(row.query_id, row.rank) for row in rows] == [
        (query, rank + 1) for query in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    exact_scores = [scores[query_ids.index(row.query_id), row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


def test_query_has_high_recall(spark, sample_dir):
    matrix = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    result_df = queries.nearest_neighbours(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result_df, matrix, range(0, len(matrix), 20), 20) >= 0.99


def test_error_bounds_prune_most_candidates_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 1000)
    rng = np.random.default_rng(0)
    matrix = (rng.normal(0.3, 1, (6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))).astype(
        np.float32
    )
    vectors = create_embeddings_df(spark, matrix)
    query_ids = range(0, 6000, 100)
    index = build_index(vectors)
    assert (
        recall(
            find_nearest_neighbours(index, vectors.filter("vec_id % 100 = 0"), 10),
            matrix,
            query_ids,
            10,
        )
        >= 0.99
    )
    reranked, _ = IndexShard(index.quantizer, index.entries.toArrow()).candidates(
        np.array(query_ids), matrix[query_ids], 10, 2.5
    )
    assert len(reranked) < 0.02 * len(query_ids) * len(matrix)


def test_estimates_are_unbiased_and_match_reported_standard_error():
    rng = np.random.default_rng(1)
    quantizer = neighbours.Quantizer(
        np.zeros(64), np.linalg.qr(rng.normal(size=(256, 64)))[0].T
    )
    matrix = quantizer.matrix(pa.array(rng.normal(size=(4000, 64)).tolist()))
    query = np.eye(64)[0]
    codes, scale, error = quantizer.encode(matrix)
    z_scores = (
        (2.0 * np.unpackbits(codes, axis=1) - 1) @ (query @ quantizer.rotation) * scale
        - matrix @ query
    ) / error
    assert codes.shape == (4000, 32)
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)


def test_ties_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 16))
    matrix[::3] = 5 * matrix[0]
    vectors = create_embeddings_df(spark, matrix)
    result_df = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 6"), 5
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 3, 9, 12, 15]


def test_multi_round_sharded_search_preserves_recall_and_tie_breaking(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BITS", 256 * 30)
    matrix = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    matrix[::3] = 5 * matrix[0]
    vectors = create_embeddings_df(spark, matrix)
    query_ids = range(0, 1500, 20)
    result_df = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 5
    ).cache()
    assert recall(result_df, matrix, query_ids, 5) >= 0.99
    assert [
        row.vec_id for row in sorted(result_df.filter("query_id = 0").collect())
    ] == [3, 6, 9, 12, 15]


def test_first_round_with_fewer_than_k_vectors_sets_no_score_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BITS", 256 * 3)
    matrix = np.random.default_rng(4).normal(size=(30, 8)).astype(np.float32)
    vectors = create_embeddings_df(spark, matrix)
    assert (
        recall(
            find_nearest_neighbours(build_index(vectors), vectors, 29),
            matrix,
            range(30),
            29,
        )
        == 1
    )


def test_shard_returns_only_results_ranked_above_threshold(spark):
    matrix = np.array([[1.0, 0.0], [2.0, 0.0], [2.0, 1.0], [3.0, 0.0], [2.0, -1.0]])
    index = build_index(create_embeddings_df(spark, matrix))
    query_batch = {
        "vec_id": [8, 9],
        "embedding": [[1.0, 0.0]] * 2,
        "rival_score": [2.0, 7.0],
        "rival_id": [3, 0],
    }
    shard = IndexShard(index.quantizer, index.entries.toArrow())
    query_batch = pa.record_batch(query_batch)
    assert shard.search(query_batch, 5, 2.5).to_pydict() == {
        "query_id": [8] * 3,
        "vec_id": [3, 1, 2],
        "score": [3, 2, 2],
    }
    assert len(shard.search(query_batch.slice(1), 5, 2.5)) == 0


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (12, [0.0, 1.0]),
        (12, [0.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(spark, SCHEMA, [*enumerate(invalid), *rows]).selectExpr(
        "*", "'extra' AS score", "1 AS shard"
    )
    result_df = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id <= 10"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (10, 1, 12, 2.0),
        (10, 2, 11, -3.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    vectors = create_embeddings_df(spark, np.eye(3))
    assert find_nearest_neighbours(build_index(empty_df), vectors, 5).collect() == []
    assert find_nearest_neighbours(build_index(vectors), empty_df, 5).collect() == []


def test_saved_index_accepts_out_of_distribution_vectors_and_saves_in_place(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    index_path = str(tmp_path / "index")
    matrix = np.vstack(
        [rng.normal(-0.5, 1, (500, 24)), rng.normal(1, 1, (500, 24))]
    ).astype(np.float32)
    vectors = create_embeddings_df(spark, matrix)
    build_index(vectors.filter("vec_id < 500")).save(index_path)
    add_vectors(
        VectorIndex.load(spark, index_path), vectors.filter("vec_id >= 500")
    ).save(index_path)
    index = VectorIndex.load(spark, index_path)
    assert index.size == index.entries.count() == 1000
    result_df = find_nearest_neighbours(index, vectors.filter("vec_id % 20 = 0"), 10)
    assert recall(result_df, matrix, range(0, 1000, 20), 10) >= 0.99


def test_add_vectors_ignores_nulls_and_rejects_extra_dimensions(spark):
    index = build_index(create_embeddings_df(spark, np.eye(3)))
    unchanged = add_vectors(index, table(spark, SCHEMA, [(7, None)]))
    assert unchanged.size == unchanged.entries.count() == 3
    with pytest.raises(ValueError, match="4 dimensions"):
        add_vectors(index, create_embeddings_df(spark, np.eye(4)))
