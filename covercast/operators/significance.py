"""DeLong's significance test for differences in ROC AUC (DeLong, DeLong and Clarke-Pearson, 1988)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    sqrt,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from covercast.functions.columns import column, alias_columns
from covercast.functions.numbers import is_finite
from covercast.operators.comparison import MODEL
from covercast.operators.confusion import SCORE, has_label
from covercast.operators.lookup import estimate_size_bytes
from covercast.operators.ordering import add_row_numbers, running_totals
from covercast.operators.salting import salted_lookup
from covercast.operators.upsert import get_latest_records
from covercast.operators.vocabulary import INLINE_VALUES, CodeBook, join_codes
from covercast.sources.storage import materialize, stage
from covercast.spec import TRUE_LABEL

# Critical z-value for a two-sided test at the 5% level.
STANDARD_ERRORS = 1.96
# Maximum models per block (``panel``), whose counts share a row. More models add blocks instead of widening rows.
PANEL_SIZE = 8
_CASE = ("case", TRUE_LABEL)
_POINT = ("model", "panel", SCORE)


def compare_auc(scored_df: DataFrame, case_col: str, time_col: str) -> DataFrame:
    """Compute both AUCs for each model pair and test whether they differ significantly.

    Each pair is compared on the cases both models scored with the same label, using each model's latest score per case.
    Positive-negative pairs are never materialized: a running total over each model's scores counts the opposite-label
    cases below each case, and a salted join attaches the counts to tied cases. This avoids skew from a large model or
    a frequent score. Each score is ranked once per block of comparison models, and models are paired only after the
    last large shuffle.
    """
    # IDs are assigned in name order, so the lower ID of a pair is model_a.
    names_df = scored_df.select(MODEL).dropna().distinct()
    models_df = materialize(add_row_numbers(names_df, [], [col(MODEL)], "model"))
    model_ids = _code_book(models_df)
    offsets = range(min(max(model_ids.size, 1), PANEL_SIZE))
    cases_df = _pair_placement_values(
        _add_placement_values(
            _shared_case_scores(scored_df, case_col, time_col, model_ids), offsets
        )
    )

    is_positive = col(TRUE_LABEL) == 1
    label_counts = count_if(is_positive).alias("positives"), count_if(
        ~is_positive
    ).alias("negatives")
    positives = count_if(is_positive).cast("double")
    negatives = count_if(~is_positive).cast("double")

    def variance(in_class: Column, count: Column, other_count: Column) -> Column:
        return try_divide(
            var_samp(when(in_class, col("a") - col("b"))),
            count * other_count * other_count,
        )

    aucs = [
        try_divide(avg(when(is_positive, col(side))), negatives).alias(f"auc_{side}")
        for side in "ab"
    ]
    std_error = sqrt(
        variance(is_positive, positives, negatives)
        + variance(~is_positive, negatives, positives)
    )
    pairs_df = cases_df.groupBy("number_a", "number_b").agg(
        *label_counts, *aucs, std_error.alias("std_error")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            models_df.toDF(f"model_{side}", f"number_{side}"), f"number_{side}"
        )
    pairs_df = pairs_df.select(
        "model_a", "model_b", "positives", "negatives", "auc_a", "auc_b", "std_error"
    )
    auc_diff = F.abs(col("auc_a") - col("auc_b"))
    return pairs_df.withColumn(
        "significant", auc_diff > STANDARD_ERRORS * col("std_error")
    )


def _code_book(models_df: DataFrame) -> CodeBook:
    """Build the model ID mapping: a literal for few models, otherwise a lookup table with a size estimate."""
    num_models = models_df.count()
    if num_models > INLINE_VALUES:
        return CodeBook(
            num_models, table=models_df, table_bytes=estimate_size_bytes(models_df)
        )
    return CodeBook(
        num_models,
        tuple(
            row[MODEL] for row in sorted(models_df.collect(), key=lambda row: row.model)
        ),
    )


def _index_in_model_block(model: Column) -> Column:
    """Return a model's offset within its block of consecutive model IDs."""
    return model % PANEL_SIZE


def _model_block_id(model: Column) -> Column:
    """Return a model's block ID, which is the ID of the first model in the block."""
    return model - _index_in_model_block(model)


def _shared_case_scores(
    scored_df: DataFrame, case_col: str, time_col: str, model_ids: CodeBook
) -> DataFrame:
    """Return the label and score per ``case``, ``model`` and block (``panel``) of other models scoring that case."""
    valid_df = scored_df.filter(has_label() & is_finite(col(SCORE)))
    df = valid_df.select(
        MODEL,
        column(case_col).alias("case"),
        column(time_col).alias("time"),
        SCORE,
        TRUE_LABEL,
    )
    indexed_df = join_codes(
        df.dropna(subset=MODEL),
        {MODEL: model_ids},
        {"model": model_ids.code(MODEL).cast("long")},
    )
    latest_df = get_latest_records(
        indexed_df.drop(MODEL), ["model", "case"], ["time", SCORE, TRUE_LABEL]
    )
    cases_df = stage(
        latest_df.groupBy(*_CASE).agg(
            collect_list(struct("model", SCORE)).alias("scores")
        )
    )
    flat_df = cases_df.select("*", inline("scores")).withColumn(
        "rivals", array_remove("scores.model", col("model"))
    )
    return flat_df.drop("scores").withColumn(
        "panel", explode(array_distinct(transform("rivals", _model_block_id)))
    )


def _add_placement_values(scores_df: DataFrame, offsets: range) -> DataFrame:
    """Add ``beaten``: for each model in the block, the number of shared opposite-label cases with a lower score.

    Ties count as half. For a negative case this counts the positives it incorrectly outranks, which has the same
    variance as its unnormalized placement value.
    """
    is_positive = col(TRUE_LABEL) == 1
    label_conditions = {"positives": is_positive, "negatives": ~is_positive}
    counts = {
        f"{label}_{offset}": count_if(
            condition & array_contains("rivals", col("panel") + offset)
        )
        for label, condition in label_conditions.items()
        for offset in offsets
    }
    # Carry the case key through the aggregation for unique scores, so only tied scores need to be joined back.
    case_key = {name: F.min(name) for name in _CASE}
    counts_df = scores_df.groupBy(*_POINT).agg(
        *alias_columns(counts),
        *alias_columns(case_key),
        (F.count("*") > 1).alias("tied"),
    )
    sum_cols = {f"{name}_so_far": col(name) for name in counts}
    totals_df = running_totals(counts_df, ["model", "panel"], [col(SCORE)], sum_cols)

    def count_below(label: str, other: str, offset: int) -> Column:
        # Leave the count null when no case with this score needs it, since nulls add almost no shuffle cost.
        return when(
            col(f"{label}_{offset}") > 0,
            col(f"{other}_{offset}_so_far") - col(f"{other}_{offset}") / 2,
        )

    below_cols = [
        array(
            *[count_below("positives", "negatives", offset) for offset in offsets]
        ).alias("negatives_below"),
        array(
            *[count_below("negatives", "positives", offset) for offset in offsets]
        ).alias("positives_below"),
    ]
    join_key = struct(*_POINT).alias("point")
    untied_df = totals_df.filter(~col("tied")).select(join_key, *_CASE, *below_cols)
    tied_df = salted_lookup(
        scores_df.select(join_key, *_CASE),
        totals_df.filter("tied").select(join_key, *below_cols),
        "point",
        "case",
    )
    placements_df = untied_df.unionByName(
        tied_df.filter(col("negatives_below").isNotNull())
    )
    placement = when(is_positive, col("negatives_below")).otherwise(
        col("positives_below")
    )
    return placements_df.select(
        *_CASE, "point.model", "point.panel", placement.alias("beaten")
    )


def _pair_placement_values(df: DataFrame) -> DataFrame:
    """Return the label and both placement counts, ``a`` and ``b``, for each shared case and pair of model IDs."""
    # Grouping by block pair bounds each list, however many models scored the case. Repartition first: the input is
    # distributed by score, so partial aggregation would only increase the shuffle size.
    blocks = (_model_block_id(col("model")), col("panel"))
    group_keys = (*_CASE, "panel_a", "panel_b")
    keyed_df = df.withColumns(
        {"panel_a": least(*blocks), "panel_b": greatest(*blocks)}
    ).repartition(*group_keys)
    grouped_df = keyed_df.groupBy(*group_keys).agg(
        collect_list(struct("model", "panel", "beaten")).alias("sides")
    )
    a, b = col("side_a"), col("side_b")
    pairs_df = grouped_df.withColumn("side_a", explode("sides")).withColumn(
        "side_b", explode("sides")
    )
    return pairs_df.filter(
        (a["model"] < b["model"]) & (a["panel"] == _model_block_id(b["model"]))
    ).select(
        a["model"].alias("number_a"),
        b["model"].alias("number_b"),
        TRUE_LABEL,
        get(a["beaten"], _index_in_model_block(b["model"])).alias("a"),
        get(b["beaten"], _index_in_model_block(a["model"])).alias("b"),
    )
