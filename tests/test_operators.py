"""Test the table operators on small DataFrames against hand-computed values and MLlib transformers."""

import math
import random
from itertools import permutations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.sql.functions import col, desc, expr, lit, nullif, spark_partition_id

from covercast import TableSpec
from covercast.operators import (
    cleaning,
    lookup,
    profiling,
    projection,
    splitting,
    vectors,
    vocabulary,
)
from covercast.operators.encoding import Encoding, fit_encoding
from covercast.operators.ordering import running_totals
from covercast.operators.upsert import upsert
from covercast.plans import features, features_sql, preparation, preparation_sql
from covercast.plans.tables import COVERAGE, read_rows_with_splits
from covercast.sources.storage import materialize
from tests import made_up
from tests.support import assert_matches_sql, assert_same_rows, settings, table


def test_prepare_labels_exact_matches_positive_and_drops_missing_outcomes(spark):
    outcomes = ["Covered", "covered", "Not Covered", "  ", " ", "", None]
    df = table(
        spark,
        "id int, `raw.outcome` string, `x y` double",
        [(n, o, math.nan) for n, o in enumerate(outcomes)],
    )
    prepared_df = cleaning.prepare(
        df, TableSpec("raw.outcome", "Covered", ("x y",), {"x y": 2}), ["id"]
    )
    assert prepared_df.collect() == [(0, 2.0, 1), (1, 2.0, 0), (2, 2.0, 0), (3, 2.0, 0)]


@pytest.mark.parametrize(
    "features, fills",
    [((), {}), (("a", "a"), {"a": 0}), (("a",), {"b": 0}), (("a",), {"a": 0, "y": 0})],
)
def test_invalid_table_spec_raises(features, fills):
    with pytest.raises(ValueError):
        TableSpec("y", 1, features, fills)


def test_impute_max_uses_maxima_from_training_data(spark):
    train_df = table(
        spark, "t string, n double", [("Z", 1.0), ("a", math.nan), ("Z", None)]
    )
    test_df = table(spark, "t string, n double", [(None, None), ("zz", 5.0)])
    assert cleaning.impute_max(test_df, ["t", "n"], fit_on=train_df).collect() == [
        ("a", 1.0),
        ("zz", 5.0),
    ]


def test_rename_columns_swaps_names_and_rejects_missing_columns(spark):
    df = table(spark, "a int, b int", [(1, 2)])
    assert projection.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    with pytest.raises(ValueError, match="absent"):
        projection.rename_columns(df, {"c": "d"})


def test_describe_columns_summarizes_numeric_and_string_columns(spark):
    df = table(spark, "n int, t string", [(1, "1"), (3, "z"), (None, "3")])
    expected = [
        ("n", 2, 2.0, 2**0.5, 1.0, 3.0, None, None),
        ("t", 3, 2.0, 2**0.5, None, None, "1", "z"),
    ]
    assert_same_rows(profiling.describe_columns(df).collect(), expected)


@pytest.mark.parametrize("key", ["key", None])
def test_splits_are_disjoint_complete_and_proportional(spark, key):
    df = spark.range(5000).withColumn("key", nullif("id", lit(9))).repartition(3)
    splits = dict(zip("abc", splitting.split_rows(df, (6, 3, 1), key)))
    assert sorted(
        row.id for split_df in splits.values() for row in split_df.collect()
    ) == list(range(5000))
    assert dict(profiling.row_counts(splits).collect()) == pytest.approx(
        {"a": 3000, "b": 1500, "c": 500}, abs=150
    )
    assert projection.preview(splits["a"], 7).count() == 7


def test_keyed_split_is_independent_of_partitioning(spark):
    df = spark.range(500)
    train_df, _ = splitting.split_rows(df.repartition(5), key="id")
    assert_same_rows(
        train_df.collect(),
        splitting.assign_splits(df, "id")
        .filter("split = 'train'")
        .select("id")
        .collect(),
    )


def test_random_folds_divide_training_rows_evenly(spark):
    fold_sizes = dict(
        splitting.assign_splits(spark.range(30_000)).groupBy("fold").count().collect()
    )
    assert fold_sizes == pytest.approx({0: 7000, 1: 7000, 2: 7000, None: 9000}, abs=350)


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "big", "big", str(rng.randrange(40))]), n, rng.randrange(9))
        for n in range(900)
    ]
    df = table(spark, "g string, n int, x int", rows)
    expected = [
        (g, n, x, sum(y for h, m, y in rows if h == g and m >= n)) for g, n, x in rows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            running_totals(df, ["g"], [desc("n")], {"so_far": col("x")}).collect(),
            expected,
        )


def test_null_and_unseen_strings_share_out_of_vocabulary_index(spark):
    train_df = table(
        spark, "t string", [("b",), ("b",), ("a",), ("a",), ("c",), ("",), (None,)]
    )
    assert [
        row.value
        for row in vocabulary.fit_vocabulary(train_df, ["t"]).orderBy("code").collect()
    ] == [*"ab", "", "c"]
    test_df = table(spark, "t string", [("a",), ("",), ("z",), (None,)])
    indexed_df = vocabulary.index_strings(
        test_df, vocabulary.fit_code_books(train_df, ["t"])
    )
    assert [row.t_idx for row in indexed_df.collect()] == [0, 2, 4, 4]


def test_vocabulary_too_large_to_broadcast_gives_same_indices(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ONE_IN", 60)
    assert_matches_sql(
        features.index_strings(spark, odd_dir), odd_dir, features_sql.INDEX_STRINGS
    )


def test_lookup_avoids_shuffle_skew_from_hot_keys(spark, many_partitions):
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    )
    skewed_df = spark.range(0, 16_000, numPartitions=8).select(join_key.alias("key"))
    lookup_df = spark.range(16_000).selectExpr("id AS key", "id * id AS square")
    joined_df = lookup.lookup(
        skewed_df, lookup_df, "key", table_bytes=lookup.BROADCAST_BYTES + 1
    )
    assert (
        joined_df.filter("square <=> if(key >= 0, key * key, NULL)").count() == 16_000
    )
    assert (
        max(row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect())
        < 2000
    )


def test_large_streaming_lookup_spreads_hot_key_across_partitions(
    spark, many_partitions, tmp_path
):
    spark.range(0, 800, numPartitions=8).selectExpr("bigint(7) AS key").write.parquet(
        f"{tmp_path}/keys"
    )
    stream_df = spark.readStream.schema("key long").parquet(f"{tmp_path}/keys")
    output_rows = []
    lookup_df = spark.range(10).selectExpr("id AS key", "id * id AS square")
    joined_df = lookup.lookup(
        stream_df, lookup_df, "key", lookup.BROADCAST_BYTES + 1
    ).withColumn("task", spark_partition_id())
    writer = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert [row.square for row in output_rows] == [49] * 800 and len(
        {row.task for row in output_rows}
    ) > 1


def test_indexes_and_scales_vector_column(spark):
    schema = "a int, b int, c int"
    cols = ["a", "b", "c"]
    train_df = vectors.assemble_vector(
        table(spark, schema, [(2014, -1, 7), (2016, 0, 7), (2020, 0, 7)]), cols
    )
    test_df = vectors.assemble_vector(
        table(spark, schema, [(2016, -1, 7), (2026, 5, 7)]), cols
    )
    indexed_df = vectors.index_vector(test_df, "features", train_df, max_categories=2)
    assert [list(row.v_features) for row in indexed_df.collect()] == [
        [2016, 1, 0],
        [2026, 2, 0],
    ]
    scaled_df = vectors.scale_min_max(test_df, "features", train_df)
    assert [list(row.s_features) for row in scaled_df.collect()] == [
        [2 / 6, 0, 0.5],
        [2, 6, 0.5],
    ]
    assert scaled_df.columns == [*test_df.columns, "s_features"]


def test_indexes_and_scales_numeric_columns(spark):
    schema = "a int, b int, c int"
    cols = ["a", "b", "c"]
    train_df = table(spark, schema, [(2014, -1, 7), (2016, 0, 7), (2020, 5, 7)])
    test_df = table(spark, schema, [(2016, -1, 7), (2026, 5, 7)])

    def collect_indexed(**options):
        return (
            vectors.index_vector(test_df, cols, fit_on=train_df, **options)
            .drop(*cols)
            .collect()
        )

    assert collect_indexed() == [(1, 1, 0), (3, 2, 0)]
    assert collect_indexed(unseen="skip") == [(1, 1, 0)]
    assert collect_indexed(max_categories=2) == [(2016, -1, 0), (2026, 5, 0)]
    with pytest.raises(ValueError, match="keep"):
        collect_indexed(unseen="error")
    assert vectors.scale_min_max(test_df, cols, train_df).drop(*cols).collect() == [
        (1 / 3, 0, 0.5),
        (2, 1, 0.5),
    ]


def test_assemble_vector_concatenates_vectors_and_rejects_nulls(spark):
    pairs_df = vectors.assemble_vector(
        table(spark, "a int, b double", [(1, 0.5)]), ["b", "a"], "pair"
    )
    assert list(vectors.assemble_vector(pairs_df, ["a", "pair"]).first().features) == [
        1,
        0.5,
        1,
    ]
    with pytest.raises(Exception, match="cannot hold a null"):
        vectors.assemble_vector(table(spark, "a int", [(None,)]), ["a"]).collect()


def test_single_pass_encoding_matches_mllib_transformers(spark, sample_dir):
    df = read_rows_with_splits(spark, sample_dir)
    index_cols = {
        name: f"{name}_code"
        for name in COVERAGE.features
        if name in COVERAGE.text_columns
    }
    stages = [
        StringIndexer(
            inputCols=list(index_cols),
            outputCols=list(index_cols.values()),
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[index_cols.get(name, name) for name in COVERAGE.features],
            outputCol="raw",
        ),
        VectorIndexer(inputCol="raw", outputCol="recoded", handleInvalid="skip"),
        MinMaxScaler(inputCol="recoded", outputCol="scaled"),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(df.filter("split = 'train'"))
        .transform(df)
        .select("row_id", "scaled")
    )
    actual_df = features.encode_features(spark, sample_dir).drop("split", "label")
    assert_same_rows(
        actual_df.collect(),
        [
            (row_id, *scaled.toArray().tolist())
            for row_id, scaled in expected_df.collect()
        ],
    )


def test_encoding_with_large_vocabulary_round_trips_through_save_and_load(
    spark, tmp_path
):
    df = spark.range(900).selectExpr(
        "id", "string(id % 300 + id div 800) AS word", "id % 2 AS flag"
    )
    encoding = fit_encoding(df.filter("id < 250"), ["word", "flag", "id"])
    assert encoding.books["word"].table is not None
    encoding.save(spark, str(tmp_path))
    assert_same_rows(
        Encoding.load(spark, str(tmp_path)).transform(df).collect(),
        encoding.transform(df).collect(),
    )


def test_upsert_is_independent_of_batch_order(spark):
    schema = "key int, version int, value string"
    batches = [
        [(1, 5, "new"), (3, 1, "added")],
        [(1, 4, "late"), (3, 2, None)],
        [(1, 5, "new")],
    ]
    for batch_order in permutations(batches):
        merged_df = table(spark, schema, [(1, None, "old"), (2, None, "kept")])
        for batch in batch_order:
            merged_df = materialize(
                upsert(merged_df, table(spark, schema, batch), "key", ["version"])
            )
        assert sorted(merged_df.collect()) == [
            (1, 5, "new"),
            (2, None, "kept"),
            (3, 2, None),
        ]


def test_replaying_older_feed_leaves_merged_table_unchanged(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    preparation.merge_filings(spark, odd_dir, output_dir)
    partial_dir = made_up.write_tables(
        tmp_path, benefit_feed=made_up.generate_edge_case_tables()["benefit_feed"][:80]
    )
    assert_matches_sql(
        preparation.merge_filings(spark, partial_dir, output_dir),
        odd_dir,
        preparation_sql.MERGE_FILINGS,
    )
