"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per allowed copy. A document's virtual finish
time is its queue's cumulative word count, including the document, divided by the source's weight. Sorting all queues
by finish time interleaves the sources proportionally, so the mix is the prefix of that order up to the word budget.
Once a source is exhausted, its share is redistributed to the others by weight.

Only ids and sizes are sorted, using range partitioning, so even the largest source is spread over enough tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from covercast.llm.texts import DOC_ID, TEXT, text_or_empty, split_words
from covercast.operators.ordering import add_row_numbers, running_totals
from covercast.operators.salting import salted_lookup
from covercast.sources.storage import stage

SOURCE = "source"


@dataclass(frozen=True)
class MixPolicy:
    """Settings for a mix of ``budget_share`` times the corpus word count, with at most ``max_copies`` per document.

    ``weights`` maps sources to weights; unlisted sources get 0. If it is a sequence, the weights are assigned
    cyclically to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.5
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one copy"
            )


def plan_mix(docs: DataFrame, policy: MixPolicy = MixPolicy()) -> DataFrame:
    """Return the sampling plan as ``doc_id, size, source_size, target, taken, source``, with all counts in words.

    Each source's ``target`` is its weighted share of the budget, capped at ``max_copies`` times its size, with any
    excess redistributed by weight. ``taken`` is the number of words a document contributes across its copies.
    Documents are sampled whole, so a source can miss its target by about one document length.

    Null is treated as a regular source. Text that is null or has no words has size 0 and is never sampled. Long texts
    are not truncated. Ties are broken by a seeded hash, so results are deterministic on any cluster. Each input row,
    including duplicates and rows with a null id, produces one output row, and duplicates are sampled together. Empty
    input returns no rows.
    """
    sampled_words = (col("size") * F.size("positions")).alias("taken")
    exploded = _build_schedule(docs, policy).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    return exploded.select(
        f"item.{DOC_ID}",
        "size",
        "source_size",
        "target",
        sampled_words,
        f"queue.{SOURCE}",
    )


def mix_sources(
    docs: DataFrame, policy: MixPolicy = MixPolicy(), position: str | None = None
) -> DataFrame:
    """Return each input row, with all its columns, once per copy sampled by ``plan_mix``.

    ``position`` names a column to add or replace with the row's word offset in the mix. Sorting by it interleaves the
    sources proportionally throughout the mix.
    """
    sampled = (
        _build_schedule(docs, policy)
        .filter(F.size("positions") > 0)
        .select("item", "positions")
    )
    rows = docs.select(_shuffle_key(policy), struct("*").alias("row")).join(
        sampled, "item"
    )
    copies = rows.select("row", explode("positions").alias("position"))
    row = col("row").withField(position, col("position")) if position else col("row")
    return copies.select(row.alias("row")).select("row.*")


def _shuffle_key(policy: MixPolicy) -> Column:
    """Build a key identifying a row. Its first field is a seeded hash, so it sorts in pseudorandom order."""
    return struct(
        xxhash64(lit(policy.seed), DOC_ID, _null_safe_source_key(), TEXT).alias("draw"),
        DOC_ID,
    ).alias("item")


def _null_safe_source_key() -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return struct(isnull(SOURCE).alias("unnamed"), SOURCE)


def _build_schedule(docs: DataFrame, policy: MixPolicy) -> DataFrame:
    """Return one row per ``item``, with the mix ``positions`` of its copies that finish within the budget."""
    size = F.size(split_words(text_or_empty())).cast("long")
    doc_sizes = docs.select(
        _shuffle_key(policy), _null_safe_source_key().alias("queue"), size.alias("size")
    )
    items = stage(
        doc_sizes.groupBy("item", "queue", "size").agg(count("*").alias("rows"))
    )
    words = col("size") * col("rows")

    sources = stage(
        _assign_source_weights(
            items.groupBy("queue").agg(F.sum(words).alias("source_size")),
            policy.weights,
        )
    )
    budget, fill_level = _compute_budget_and_fill_level(sources, policy)
    target = least(
        col("weight") * fill_level, col("source_size") * float(policy.max_copies)
    )

    queued = running_totals(items, ["queue"], [col("item")], {"queued": words})
    candidates = salted_lookup(
        queued, sources.withColumn("target", target), "queue", "item"
    )
    candidates = candidates.withColumn(
        "copy", explode(lit(list(range(policy.max_copies))))
    )
    finish = try_divide(col("copy") * col("source_size") + col("queued"), "weight")
    order = [asc_nulls_last("finish"), col("item"), col("copy")]
    schedule = running_totals(
        candidates.withColumn("finish", when(words > 0, finish)),
        [],
        order,
        {"served": words},
    )

    # Include the document that crosses the budget if doing so brings the total closer to the budget.
    is_sampled = col("finish").isNotNull() & (col("served") - words / 2 <= budget)
    positions = collect_list(when(is_sampled, col("served") - words)).alias("positions")
    return schedule.groupBy(
        "item", "queue", "size", "rows", "source_size", "target"
    ).agg(positions)


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = col("queue")[SOURCE]
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(
            lit(list(by_name)).cast("array<string>"), lit(list(by_name.values()))
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(lookup[source], lit(0.0))
        )
        return sources.withColumn("weight", weight)
    weight_cycle = lit([float(weight) for weight in weights])
    numbered = add_row_numbers(sources, [], [col("queue")], "number")
    return numbered.withColumn(
        "weight", weight_cycle[col("number") % len(weights)]
    ).drop("number")


def _compute_budget_and_fill_level(
    sources: DataFrame, policy: MixPolicy
) -> tuple[float, float]:
    """Return the word budget and the water-filling level: words per unit of weight for non-exhausted sources.

    Sources are exhausted in order of capacity per unit of weight. Each candidate level assumes that a prefix of that
    order is exhausted and splits the remaining budget among the rest. No candidate exceeds the true level, and the
    correct prefix matches it exactly, so the level is the maximum candidate.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = policy.budget_share * (total_words or 0)
    capacity = col("source_size") * policy.max_copies
    weight = col("weight")
    cumulative = running_totals(
        sources.filter(weight > 0),
        [],
        [capacity / weight, col("queue")],
        {"supplied": capacity, "weighed": weight},
    )
    level = try_divide(
        budget - (col("supplied") - capacity),
        (total_weight or 0) - (col("weighed") - weight),
    )
    return budget, cumulative.agg(F.max(level)).first()[0] or 0.0
