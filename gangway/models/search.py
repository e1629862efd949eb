"""Classifier training and hyperparameter selection by cross-validation."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_trainable
from gangway.functions.splits import FOLDS, SEED
from gangway.models import grids
from gangway.models.boosting import fit_boosted_trees
from gangway.models.forests import fit_decision_trees, fit_random_forests
from gangway.models.grids import Setting
from gangway.models.logistic import fit_logistic_regressions
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import (
    Model,
    linear_probability,
    classifier_group_probabilities,
    routed_probability,
)
from gangway.models.training_set import FittedClassifiers, TrainingSet
from gangway.operators.metrics import compute_metrics
from gangway.operators.splitting import assign_folds
from gangway.roles import Roles
from gangway.session import run_concurrently, ensure_min_partitions

_FITTERS = {
    grids.LOGISTIC_REGRESSION: fit_logistic_regressions,
    grids.DECISION_TREE: fit_decision_trees,
    grids.RANDOM_FOREST: fit_random_forests,
    grids.BOOSTED_TREES: fit_boosted_trees,
}


class Trial(NamedTuple):
    """A hyperparameter setting and its validation AUC per fold (None if a class is missing)."""

    setting: Setting
    fold_aucs: list[float | None]

    @property
    def avg_auc(self) -> float | None:
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return math.fsum(valid_aucs) / len(valid_aucs) if valid_aucs else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, taking the first on ties."""
    return max(trials, key=lambda trial: -1 if trial.avg_auc is None else trial.avg_auc)


def group_trials_by_family(trials: Sequence[Trial]) -> dict[str, list[Trial]]:
    families = dict.fromkeys(trial.setting.family for trial in trials)
    return {
        name: [trial for trial in trials if trial.setting.family == name]
        for name in families
    }


def fit_models(training: TrainingSet, settings: Sequence[Setting]) -> list[Model]:
    """Fit one model per setting on the full training set."""
    fitted = _run_per_family(
        training,
        settings,
        lambda family, grid: _FITTERS[family](training, grid, [None]),
    )
    return [Model(training.preprocessor, fitted[setting, None]) for setting in settings]


def fit_model(df: DataFrame, roles: Roles, setting: Setting) -> Model:
    """Fit the preprocessor on all rows and a classifier on the trainable rows."""
    (model,) = fit_models(TrainingSet(df, Preprocessor.fit(df, roles)), [setting])
    return model


def cross_validate(training: TrainingSet, settings: Sequence[Setting]) -> list[Trial]:
    """Compute each setting's exact AUC on each fold, using a model fitted on the other folds."""
    folds = range(training.folds)

    def evaluate_family(family: str, grid: list[Setting]) -> dict:
        return _compute_validation_aucs(
            training, grid, _FITTERS[family](training, grid, folds)
        )

    aucs = _run_per_family(training, settings, evaluate_family)
    return [
        Trial(setting, [aucs[setting, fold] for fold in folds]) for setting in settings
    ]


def select_model(
    training: TrainingSet, settings: Sequence[Setting]
) -> tuple[list[Trial], Model]:
    """Cross-validate the settings and refit the best one on the full training set."""
    if len(settings) == 1:
        # With only one candidate, the refit can run concurrently with cross-validation.
        steps = [
            partial(step, training, settings) for step in (cross_validate, fit_models)
        ]
        trials, (model,) = run_concurrently(training.spark, steps)
    else:
        trials = cross_validate(training, settings)
        (model,) = fit_models(training, [select_best_trial(trials).setting])
    return trials, model


def score_out_of_fold(
    df: DataFrame, roles: Roles, setting: Setting, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the trainable rows with `fold_no` and an out-of-fold `probability`.

    Unlike in `cross_validate`, the preprocessor's means and labels also exclude the held-out fold.
    """
    fold_no = F.col("fold_no")
    trainable_df = assign_folds(df.filter(is_trainable(roles)), roles.key, folds, seed)
    other_folds = F.explode(F.array_remove(F.lit(list(range(folds))), fold_no))
    preprocessors = Preprocessor.fit_per_group(
        trainable_df, roles, other_folds, range(folds)
    )

    def fit_fold(fold: int) -> Model:
        training = TrainingSet(
            trainable_df.filter(fold_no != fold), preprocessors[fold], folds, seed
        )
        return fit_models(training, [setting])[0]

    models = run_concurrently(
        df.sparkSession, [partial(fit_fold, fold) for fold in range(folds)]
    )
    return trainable_df.withColumn(
        "probability", routed_probability(fold_no, dict(enumerate(models)))
    )


def _run_per_family(
    training: TrainingSet,
    settings: Sequence[Setting],
    func: Callable[[str, list[Setting]], dict],
) -> dict:
    """Run `func` concurrently on each model family's settings and merge the results."""
    families: dict[str, list[Setting]] = {}
    for setting in settings:
        families.setdefault(setting.family, []).append(setting)
    results = run_concurrently(
        training.spark, [partial(func, *item) for item in families.items()]
    )
    return {key: value for result in results for key, value in result.items()}


def _compute_validation_aucs(
    training: TrainingSet, settings: Sequence[Setting], fitted: FittedClassifiers
) -> dict[tuple[Setting, int], float | None]:
    """Compute a family's AUCs in one pass, scoring each row with all models that held it out."""
    folds = range(training.folds)
    # Deduplicate settings that share classifier instances, so they are scored once and tie exactly.
    model_ids = {s: tuple(id(fitted[s, fold]) for fold in folds) for s in settings}
    unique_settings = {key: setting for setting, key in model_ids.items()}
    classifier_groups = {
        fold: (
            training.layout,
            [fitted[setting, fold] for setting in unique_settings.values()],
        )
        for fold in folds
    }

    if settings[0].family == grids.LOGISTIC_REGRESSION:
        label = F.col("label").cast("bigint")
        df = ensure_min_partitions(training.rows).withColumns(
            {"positives": label, "negatives": 1 - label}
        )
        classifiers = [
            classifier
            for _, group in classifier_groups.values()
            for classifier in group
        ]
        classifier_index = F.col("fold_no") * len(unique_settings) + F.col("model_no")
        score = linear_probability(
            classifier_index, classifiers, training.layout, training.codes
        )
        exploded_df = df.withColumn(
            "model_no", F.explode(F.lit(list(range(len(unique_settings)))))
        )
        scored_df = exploded_df.withColumn("score", score)
    else:
        scores = F.posexplode(
            classifier_group_probabilities(
                F.col("fold_no"), training.codes, classifier_groups
            )
        )
        df = ensure_min_partitions(training.cells.for_validation())
        scored_df = df.select("*", scores.alias("model_no", "score"))
    counts_df = scored_df.groupBy("model_no", "fold_no", "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    keys = list(unique_settings)
    metric_rows = compute_metrics(counts_df, by=["model_no", "fold_no"]).collect()
    aucs = {(keys[row.model_no], row.fold_no): row.auc for row in metric_rows}
    return {
        (s, fold): aucs.get((model_ids[s], fold)) for s in settings for fold in folds
    }
