"""Hyperparameter tuning by ROC AUC on validation data.

A search avoids a full pipeline fit per candidate and fold. Features are encoded once per fold, candidates that are
provably submodels of a larger model reuse its fit, fits run concurrently, and one query per fold evaluates a batch of
completed fits while the next ones run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.learning.experiment import (
    DataSplit,
    Experiment,
    build_holdout_experiment,
)
from covercast.learning.families import (
    FactorizationMachineFamily,
    ModelFamily,
    FitScheduler,
    Hyperparameters,
    TreeFamily,
    random_forest,
)
from covercast.learning.forest import TREE_RULES
from covercast.learning.model import Model, train
from covercast.learning.parallel import PARALLELISM, parallel_map, results_as_ready
from covercast.learning.scorers import (
    PLACE,
    Scorer,
    forest_scorer,
    formula_scorer,
    score_arrays,
)
from covercast.learning.training_set import WEIGHT, TrainingSet
from covercast.learning.trees import (
    grows_level_wise,
    nodes_scorer,
    build_submodel_scorer,
)
from covercast.operators.comparison import MODEL, RAW_SCORE
from covercast.operators.confusion import SCORE
from covercast.operators.curves import auc_roc, downsampled_auc_roc
from covercast.operators.splitting import is_in_sample
from covercast.sources.storage import create_small_table
from covercast.spec import TableSpec

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}

# Hyperparameters that control when a solver stops without affecting its steps.
STOPPING = ("max_iterations", "stop_tolerance")
FITS_PER_QUERY = 18


class RocAucMetric(NamedTuple):
    """ROC AUC with rows ranked by ``score``: exact, or from a curve downsampled to about ``points`` points."""

    score: str
    points: int = 0


EXACT = RocAucMetric(SCORE)
# The default metric of MLlib's evaluator. It ranks a single tree's leaves by their count of positives.
BINNED_RAW = RocAucMetric(RAW_SCORE, 1000)


class Trial(NamedTuple):
    """The result of one candidate on one fold, with an AUC for each of the search's metrics."""

    family: str
    candidate: int
    fold: int
    valid_rows: int
    areas: Sequence[float | None]


class TrialLog:
    """A log of completed trials. A search skips trials that are already in its log."""

    def __init__(self, trials: Iterable[Trial] = ()) -> None:
        self.trials = {trial[:3]: trial for trial in trials}

    def add(self, trials: Sequence[Trial]) -> None:
        """Record completed trials."""
        self.trials.update((trial[:3], trial) for trial in trials)


class _FitTask(NamedTuple):
    """A group of candidates, keyed by index, that are trained together on one fold."""

    family: ModelFamily
    candidates: dict[int, Hyperparameters]
    fold: int


@dataclass(frozen=True)
class SearchResult:
    """The results of a hyperparameter search for one model family.

    Attributes:
        family: The model family, whose ``candidates()`` are indexed from 0.
        areas: ROC AUC per candidate and fold, or None where the fold is missing a class.
        fit_rows: The number of training rows per fold.
        valid_rows: The number of validation rows per fold.
    """

    family: ModelFamily
    areas: Sequence[Sequence[float | None]]
    fit_rows: Sequence[int]
    valid_rows: Sequence[int]

    @property
    def mean_areas(self) -> list[float | None]:
        """Each candidate's mean AUC across folds, or None if any fold's AUC is undefined."""
        return [None if None in aucs else fmean(aucs) for aucs in self.areas]

    @property
    def best(self) -> int:
        """The index of the candidate with the highest mean AUC. Ties go to the lowest index."""
        return argmax(self.mean_areas)

    @property
    def best_area(self) -> float | None:
        """The mean AUC of the best candidate."""
        return self.mean_areas[self.best]

    def trials(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold: ``model_name, candidate, fold, roc_auc``."""
        rows = (
            {
                MODEL: self.family.name,
                "candidate": candidate,
                "fold": fold,
                "roc_auc": auc,
            }
            for candidate, aucs in enumerate(self.areas)
            for fold, auc in enumerate(aucs)
        )
        return create_small_table(
            spark, rows, f"{MODEL} string, candidate int, fold int, roc_auc double"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``candidate``: hyperparameters, ``auc_<fold>`` per fold, ``mean_auc`` and ``is_best``."""
        defaults = self.family.defaults
        schema = {
            "candidate": "int",
            **{
                name: _SQL_TYPES[type(defaults.get(name, values[0]))]
                for name, values in self.family.grid.items()
            },
            **{f"auc_{fold}": "double" for fold in range(len(self.valid_rows))},
            "mean_auc": "double",
            "is_best": "boolean",
        }
        best_index = self.best
        results = zip(self.family.candidates(), self.areas, self.mean_areas)
        rows = (
            dict(
                zip(
                    schema,
                    (index, *params.values(), *aucs, mean_auc, index == best_index),
                )
            )
            for index, (params, aucs, mean_auc) in enumerate(results)
        )
        return create_small_table(
            spark,
            rows,
            ", ".join(f"{name} {data_type}" for name, data_type in schema.items()),
        )


def argmax(values: Sequence[float | None]) -> int:
    """Return the index of the first maximum value. None ranks below any number."""
    return max(
        range(len(values)),
        key=lambda index: (values[index] is not None, values[index] or 0.0),
    )


def grid_search(
    split: DataSplit,
    family: ModelFamily,
    parallelism: int = PARALLELISM,
    measure: RocAucMetric = EXACT,
) -> SearchResult:
    """Fit every candidate on a split's training rows and evaluate it on the split's held-out rows."""
    return search([split], [family], parallelism, [measure])[0]


def cross_validate(
    experiment: Experiment,
    family: ModelFamily,
    parallelism: int = PARALLELISM,
    measure: RocAucMetric = EXACT,
) -> SearchResult:
    """Evaluate every candidate on each fold of an experiment."""
    return search(experiment.folds, [family], parallelism, [measure])[0]


def select_best(results: Sequence[SearchResult], split: DataSplit) -> Model:
    """Refit the best candidate across all search results on a split's training rows. Ties go to the first."""
    best_result = results[argmax([result.best_area for result in results])]
    return train(
        split, best_result.family, best_result.family.candidates()[best_result.best]
    )


def tune(
    experiment: Experiment,
    family: ModelFamily,
    parallelism: int = PARALLELISM,
    measure: RocAucMetric = EXACT,
    trial_log: TrialLog | None = None,
) -> tuple[SearchResult, Model]:
    """Cross-validate a family's candidates on an experiment's folds, and refit the best on all training rows."""
    [result] = search(experiment.folds, [family], parallelism, [measure], trial_log)
    return result, select_best([result], experiment.final)


def holdout_validate(
    rows: DataFrame,
    spec: TableSpec,
    family: ModelFamily,
    key: str | None = None,
    train_ratio: float = 0.8,
) -> tuple[SearchResult, Model]:
    """Like ``tune``, but with a single train/validation split that trains on ``train_ratio`` of the rows."""
    return tune(
        build_holdout_experiment(
            rows, spec, ~is_in_sample(key, train_ratio, "holdout")
        ),
        family,
    )


def search(
    splits: Sequence[DataSplit],
    families: Sequence[ModelFamily],
    parallelism: int = PARALLELISM,
    measures: Sequence[RocAucMetric] = (EXACT,),
    trial_log: TrialLog | None = None,
) -> list[SearchResult]:
    """Evaluate every family's candidates on all splits, with at most ``parallelism`` concurrent fits.

    Returns one result per family and metric, ordered by family first. All metrics use the same fitted models.
    """
    trial_log = trial_log or TrialLog()
    tasks = [
        _FitTask(family, group, fold)
        for family in families
        for group in _group_candidates(family)
        for fold in range(len(splits))
        if any((family.name, index, fold) not in trial_log.trials for index in group)
    ]
    scheduler = FitScheduler(splits[0].training, families, parallelism)

    def run_fit(task: _FitTask) -> tuple[_FitTask, list[Scorer]]:
        candidates = [
            {**task.family.defaults, **params} for params in task.candidates.values()
        ]
        with scheduler.turn(task.family):
            return task, _fit_scorers(
                task.family, candidates, splits[task.fold].training
            )

    with results_as_ready(
        splits[0].held_out.sparkSession, run_fit, tasks, scheduler.fits
    ) as completed_fits:
        # Large training sets allow fewer concurrent fits, so expensive fits are logged sooner, in smaller batches.
        for batch in batched(completed_fits, min(scheduler.fits**2, FITS_PER_QUERY)):
            trial_log.add(_evaluate_trials(splits, batch, measures))

    def build_result(family: ModelFamily, measure: int) -> SearchResult:
        candidate_indices = range(len(family.candidates()))
        folds = range(len(splits))
        trials = [
            [trial_log.trials[family.name, index, fold] for fold in folds]
            for index in candidate_indices
        ]
        return SearchResult(
            family,
            [
                [trial.areas[measure] for trial in candidate_trials]
                for candidate_trials in trials
            ],
            [split.training.row_count for split in splits],
            [
                max(trial.valid_rows for trial in fold_trials)
                for fold_trials in zip(*trials)
            ],
        )

    return [
        build_result(family, measure)
        for family in families
        for measure in range(len(measures))
    ]


def compute_holdout_auc(
    eval_sets: Sequence[tuple[DataFrame, Sequence[Scorer]]],
    measure: RocAucMetric = EXACT,
) -> list[tuple[int, dict[int, float | None]]]:
    """Return the row count and the ROC AUC by score index for each pair of held-out patterns and scorers.

    Scores with no finite values are omitted. All scores of an evaluation set are evaluated in a single query.
    """
    return parallel_map(
        eval_sets[0][0].sparkSession,
        lambda eval_set: _areas(*eval_set, measure),
        eval_sets,
    )


def _areas(
    held_out: DataFrame, scorers: Sequence[Scorer], measure: RocAucMetric
) -> tuple[int, dict[int, float | None]]:
    auc_args = score_arrays(held_out, scorers), [PLACE], measure.score, WEIGHT
    rows = (
        downsampled_auc_roc(*auc_args, measure.points)
        if measure.points
        else auc_roc(*auc_args)
    ).collect()
    return max((row.positives + row.negatives for row in rows), default=0), {
        row[PLACE]: row.roc_auc for row in rows
    }


def _evaluate_trials(
    splits: Sequence[DataSplit],
    completed_fits: Sequence[tuple[_FitTask, list[Scorer]]],
    measures: Sequence[RocAucMetric],
) -> list[Trial]:
    positions_by_fold = defaultdict(dict)
    scorers_by_fold = defaultdict(list)
    for task, task_scorers in completed_fits:
        # Candidates that produced the same model share a scorer, so deduplicate to evaluate it only once.
        unique_scorers = {id(scorer): scorer for scorer in task_scorers}
        offset, stride = len(set(positions_by_fold[task.fold].values())), len(
            task.candidates
        ) // len(task_scorers)
        positions = [
            offset + list(unique_scorers).index(id(scorer)) * stride + i
            for scorer in task_scorers
            for i in range(stride)
        ]
        positions_by_fold[task.fold].update(
            ((task.family.name, index), position)
            for index, position in zip(task.candidates, positions)
        )
        scorers_by_fold[task.fold] += unique_scorers.values()
    eval_sets = [
        (splits[fold].held_out, fold_scorers)
        for fold, fold_scorers in scorers_by_fold.items()
    ]
    return [
        Trial(
            *candidate_key,
            fold,
            metric_results[0][0],
            [aucs.get(position) for _, aucs in metric_results],
        )
        for fold, *metric_results in zip(
            scorers_by_fold,
            *(compute_holdout_auc(eval_sets, measure) for measure in measures),
        )
        for candidate_key, position in positions_by_fold[fold].items()
    ]


def _group_candidates(family: ModelFamily) -> list[dict[int, Hyperparameters]]:
    """Group the candidates that may share a fit. Each group is keyed by candidate index."""
    if isinstance(family, FactorizationMachineFamily):
        return [dict(enumerate(family.candidates()))]
    groups = defaultdict(dict)
    for index, params in enumerate(family.candidates()):
        group_key = tuple(
            value
            for name, value in params.items()
            if name not in (family.nested or STOPPING)
        )
        groups[group_key][index] = params
    return (
        _group_tree_candidates(groups.values())
        if isinstance(family, TreeFamily)
        else list(groups.values())
    )


def _group_tree_candidates(
    tree_groups: Iterable[dict[int, Hyperparameters]],
) -> list[dict[int, Hyperparameters]]:
    """Group the trees that can be trained in the same passes, keeping each tree's depth variants adjacent."""
    groups = defaultdict(dict)
    for variants in tree_groups:
        for index, params in variants.items():
            groups[
                tuple(value for name, value in params.items() if name not in TREE_RULES)
            ][index] = params
    return list(groups.values())


def _fit_scorers(
    family: ModelFamily,
    candidates: Sequence[Hyperparameters],
    training_set: TrainingSet,
) -> list[Scorer]:
    if isinstance(family, TreeFamily):
        return _fit_tree_scorers(family, candidates, training_set)
    if _are_nested(family, candidates, training_set):
        return _fit_nested_scorers(family, candidates, training_set)
    if isinstance(family, FactorizationMachineFamily):
        return [
            formula_scorer(classifier)
            for classifier in family.fit_together(training_set, candidates)
        ]
    if "max_iterations" in family.defaults:
        return _fit_iterative_scorers(family, candidates, training_set)
    return [forest_scorer(family.fit(training_set, params)) for params in candidates]


def _are_nested(
    family: ModelFamily,
    candidates: Sequence[Hyperparameters],
    training_set: TrainingSet,
) -> bool:
    if family.nested and family.estimator is random_forest.estimator:
        shallower_candidates = sorted(
            candidates, key=lambda params: params["max_depth"]
        )[:-1]
        return all(
            grows_level_wise(params, training_set.width)
            for params in shallower_candidates
        )
    return bool(family.nested)


def _fit_nested_scorers(
    family: ModelFamily,
    candidates: Sequence[Hyperparameters],
    training_set: TrainingSet,
) -> list[Scorer]:
    """Train the largest tree model once, and score each candidate as a submodel of it."""
    max_params = {
        name: max(params[name] for params in candidates) for name in family.nested
    }
    classifier = family.fit(training_set, {**candidates[0], **max_params})
    submodels = [
        (params.get("tree_count", 1), params["max_depth"]) for params in candidates
    ]
    return [
        build_submodel_scorer(training_set.patterns.sparkSession, classifier, submodels)
    ]


def _fit_tree_scorers(
    family: TreeFamily, candidates: Sequence[Hyperparameters], training_set: TrainingSet
) -> list[Scorer]:
    """Train decision trees together, each to its largest depth, and score the shallower variants by truncation."""
    tree_groups = [
        list(variants)
        for _, variants in groupby(
            candidates, lambda params: {**params, "max_depth": None}
        )
    ]
    node_tables = family.grow_together(
        training_set,
        [max(variants, key=itemgetter("max_depth")) for variants in tree_groups],
    )
    submodels = (
        [(1, params["max_depth"]) for params in variants] for variants in tree_groups
    )
    return list(map(nodes_scorer, node_tables, submodels))


def _fit_iterative_scorers(
    family: ModelFamily,
    candidates: Sequence[Hyperparameters],
    training_set: TrainingSet,
) -> list[Scorer]:
    """Build scorers for candidates that differ only in their stopping criteria, reusing fits where possible.

    A fit that converged early is reused for other iteration limits that it did not reach. A fit that reached its
    iteration limit is reused for any tighter tolerance.
    """
    criteria = [
        (params["max_iterations"], params.get("stop_tolerance", 0.0))
        for params in candidates
    ]
    scorers = {}
    for max_iter, tolerance in sorted(criteria, reverse=True):
        if (max_iter, tolerance) in scorers:
            continue
        classifier, iterations = family.fit_counting(
            training_set, candidates[criteria.index((max_iter, tolerance))]
        )
        scorers[max_iter, tolerance] = formula_scorer(classifier)
        for other_max_iter, other_tolerance in criteria:
            converged = (
                iterations < other_max_iter <= max_iter and other_tolerance == tolerance
            )
            reached_max_iter = (
                iterations == other_max_iter == max_iter and other_tolerance < tolerance
            )
            if converged or reached_max_iter:
                scorers.setdefault(
                    (other_max_iter, other_tolerance), scorers[max_iter, tolerance]
                )
    return [scorers[criterion] for criterion in criteria]
