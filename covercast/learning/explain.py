"""Model explainability: feature importances, decision rules, boosting progress and feature ablation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from covercast.functions.rates import log_loss
from covercast.learning.experiment import (
    TEST_COUNT,
    TRAIN_COUNT,
    DataSplit,
    count_patterns,
    encode_patterns,
)
from covercast.learning.families import ModelFamily, decision_tree, max_concurrent_fits
from covercast.learning.model import Model
from covercast.learning.parallel import parallel_map
from covercast.learning.scorers import PLACE, Scorer, apply_scorers, formula_scorer
from covercast.learning.training_set import WEIGHT, TrainingSet
from covercast.learning.trees import build_submodel_scorer, tree_nodes
from covercast.learning.tuning import compute_holdout_auc
from covercast.operators.confusion import SCORE
from covercast.operators.curves import auc_roc
from covercast.operators.encoding import fit_encodings
from covercast.operators.splitting import is_test, is_train
from covercast.sources.storage import materialize, create_small_table
from covercast.spec import TRUE_LABEL, TableSpec


def feature_importance(spark: SparkSession, model: Model) -> DataFrame:
    """Rank a tree model's features by descending impurity-based importance, as ``rank, feature, importance``.

    Names come from the model's own encoding, so they always match the feature vector. Ties keep the vector's order.
    """
    if not hasattr(model.classifier, "featureImportances"):
        raise ValueError(
            f"only tree models have feature importances, and {model.name} is none"
        )
    importances = zip(
        model.encoding.features, model.classifier.featureImportances.toArray().tolist()
    )
    ranked = enumerate(sorted(importances, key=lambda item: -item[1]), start=1)
    rows = (
        {"rank": rank, "feature": feature, "importance": importance}
        for rank, (feature, importance) in ranked
    )
    return create_small_table(
        spark, rows, "rank int, feature string, importance double"
    )


def tree_rules(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per decision tree node, with the number of training rows of each label that reach it.

    The root is ``node_id`` 1, and node i sends rows whose encoded ``feature`` is at most ``threshold`` to node 2i
    and the others to 2i + 1.
    """
    if model.name != decision_tree.name:
        raise ValueError(
            f"only a single decision tree reads as rules, and {model.name} is none"
        )
    nodes = {row.node: row for row in tree_nodes(spark, model.classifier).collect()}
    rules, queue = [], [(nodes[0], 1)]
    for node, node_id in queue:
        negatives, positives = map(round, node.statistics)
        rule = {
            "node_id": node_id,
            "depth": node_id.bit_length() - 1,
            "negatives": negatives,
            "positives": positives,
        }
        if node.left >= 0:
            rule.update(
                feature=model.encoding.features[node.slot],
                threshold=node.threshold,
                gain=node.gain,
            )
            queue += [
                (nodes[node.left], 2 * node_id),
                (nodes[node.right], 2 * node_id + 1),
            ]
        rules.append({**rule, "prediction": int(positives > negatives)})
    schema = (
        "node_id int, depth int, feature string, threshold double, gain double, "
        "negatives bigint, positives bigint, prediction int"
    )
    return create_small_table(spark, rules, schema)


def boosting_progress(model: Model, split: DataSplit) -> DataFrame:
    """Compute the training log loss, holdout log loss and holdout ROC AUC after each boosting round."""
    submodels = [
        (num_trees, model.settings["max_depth"])
        for num_trees in range(1, model.settings["tree_count"] + 1)
    ]
    scorers = [
        build_submodel_scorer(split.held_out.sparkSession, model.classifier, submodels)
    ]
    train_scores = apply_scorers(split.training.patterns, scorers)
    test_scores = apply_scorers(split.held_out, scorers)

    def compute_mean_loss(
        scored_df: DataFrame, count_col: str, loss_col: str
    ) -> DataFrame:
        total_loss = F.sum(col(WEIGHT) * log_loss(2 * col(SCORE), col(TRUE_LABEL)))
        return scored_df.groupBy(PLACE).agg(
            F.sum(WEIGHT).alias(count_col), (total_loss / F.sum(WEIGHT)).alias(loss_col)
        )

    return (
        compute_mean_loss(train_scores, "train_rows", "train_loss")
        .join(compute_mean_loss(test_scores, "scored_rows", "test_loss"), PLACE, "left")
        .join(auc_roc(test_scores, [PLACE], weight=WEIGHT), PLACE, "left")
        .select(
            (col(PLACE) + 1).alias("round_no"),
            "train_rows",
            coalesce("scored_rows", lit(0)).alias("scored_rows"),
            "train_loss",
            "test_loss",
            col("roc_auc").alias("test_auc"),
        )
    )


def feature_ablation(
    df: DataFrame, spec: TableSpec, family: ModelFamily, extras: Sequence[str] = ()
) -> DataFrame:
    """Train an untuned linear model with all features, without each one, and with each of the ``extras`` added.

    ``df`` must be prepared and split. Returns one row per ``variant`` with ``feature_count, scored_rows, roc_auc``
    and ``auc_change`` relative to the variant 'all'. Every variant is evaluated on the same test rows: those with no
    unseen values in the spec's own features.
    """
    spark = df.sparkSession
    all_features = [*spec.features, *extras]
    variants = {
        "all": spec.features,
        **{
            f"without_{excluded}": [name for name in spec.features if name != excluded]
            for excluded in spec.features
        },
        **{f"with_{extra}": [*spec.features, extra] for extra in extras},
    }
    patterns = count_patterns(
        df, all_features, {TRAIN_COUNT: is_train(), TEST_COUNT: is_test()}
    )
    [encoding] = fit_encodings(patterns, all_features, [col(TRAIN_COUNT)])
    training_set = TrainingSet(
        materialize(encode_patterns(encoding, patterns, TRAIN_COUNT))
    )
    test_df = encode_patterns(
        encoding, encoding.only(spec.features).transform(patterns, "skip"), TEST_COUNT
    )

    def fit_variant(features: Sequence[str]) -> Scorer:
        feature_indices = [all_features.index(name) for name in features]
        return formula_scorer(
            family.fit(training_set.only(feature_indices)), feature_indices
        )

    scorers = parallel_map(
        spark,
        fit_variant,
        variants.values(),
        max_concurrent_fits(training_set, [family]),
    )
    [(scored_rows, aucs)] = compute_holdout_auc([(test_df, scorers)])
    report = (
        {
            "variant": variant,
            "feature_count": len(features),
            "scored_rows": scored_rows,
            "roc_auc": aucs.get(index),
            "auc_change": None if aucs.get(index) is None else aucs[index] - aucs[0],
        }
        for index, (variant, features) in enumerate(variants.items())
    )
    schema = "variant string, feature_count int, scored_rows bigint, roc_auc double, auc_change double"
    return create_small_table(spark, report, schema)
