"""Test that trees and forests trained on aggregated counts match MLlib without its row-level scans."""

from dataclasses import replace

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import expr

from covercast.learning import families, forest, sampling, training_set, trees, tuning
from covercast.learning.experiment import DataSplit
from covercast.learning.training_set import TrainingSet
from tests.test_training_cost import count_spark_jobs, generate_weighted_patterns


@pytest.fixture(scope="module")
def split(spark):
    """Yield a split of synthetic weighted patterns spanning multiple tasks, sampling runs and blocks.

    The data includes a constant feature, a duplicated feature and some high-weight rows.
    """
    column_overrides = {
        "slots": expr("concat(slots, array(0.5d, slots[1]))"),
        "row_weight": expr("if(slots[0] < 0.004, 700, row_weight)"),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "FEWEST_COSTLY_ROWS_PER_TASK", 1500)
        patch.setattr(training_set, "FEWEST_ROWS_PER_TASK", 500)
        patch.setattr(sampling, "ROWS_PER_RUN", 300)
        for name, value in dict(
            RUNS_PER_BLOCK=2, PATTERNS_PER_TASK=500, BINS_PER_TASK=20_000
        ).items():
            patch.setattr(forest, name, value)
        train_df, held_out_df = (
            generate_weighted_patterns(spark, 900, seed).withColumns(column_overrides)
            for seed in (1, 2)
        )
        yield DataSplit(None, None, TrainingSet(train_df), held_out_df)


@pytest.mark.parametrize(
    "settings, memory",
    [
        (dict(max_depth=8), 256),
        (dict(tree_count=90, max_bins=256), 1),
        (
            dict(
                tree_count=3,
                min_node_rows=30,
                min_gain=0.002,
                sample_share=0.5,
                seed=-7,
            ),
            256,
        ),
        (dict(tree_count=1, bootstrap=False, max_depth=3), 256),
    ],
    ids=["deep", "levels_in_parts", "limits", "one_tree"],
)
def test_random_forest_nodes_match_mllib(spark, split, monkeypatch, settings, memory):
    family = replace(families.random_forest, execution=dict(maxMemoryInMB=memory))
    expected = family.estimator(**family.params(settings)).fit(split.training.repeated)
    monkeypatch.delattr(JavaEstimator, "_fit_java")
    actual = family.fit(split.training, settings)
    assert actual.featureImportances == expected.featureImportances
    assert sorted(trees.tree_nodes(spark, actual).collect()) == sorted(
        trees.tree_nodes(spark, expected).collect()
    )


def test_tree_grid_search_shares_scans_and_matches_mllib_auc(spark, split):
    grid = dict(
        max_depth=(0, 2, 6), impurity=("gini", "entropy"), min_node_rows=(1, 20, 10**6)
    )
    family = replace(families.decision_tree, grid=grid)
    results = []
    expected = tuning.grid_search(split, families.ModelFamily(**vars(family)))
    assert (
        count_spark_jobs(
            spark, lambda: results.append(tuning.grid_search(split, family))
        )
        < 25
    )
    assert results[0].areas == expected.areas
