"""Elastic-net logistic regression for one setting or a whole grid, using shared data passes.

The objective is the mean log loss plus
`penalty * (l1_share * sum(|v|) + (1 - l1_share) / 2 * sum(v^2))`, where v is each weight times its
feature's sample standard deviation. The intercept is not penalised and constant features get
weight 0.

A fit scans the data dozens of times, and a grid would repeat that for every setting and fold.
Instead, each pass aggregates the loss and gradient of every fit that has not yet converged. Fits
are independent, so a setting produces the same weights alone as in a grid.

Rows are cached as small matrices, so a pass needs no per-row conversion and evaluates all fits
with two matrix multiplications per block.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gangway.models.classifier import Classifier, check_model_size
from gangway.models.grids import LOGISTIC_REGRESSION, Setting
from gangway.models.layout import FeatureLayout
from gangway.models.quasi_newton import QuasiNewtonOptimizer
from gangway.models.training_set import FittedClassifiers, TrainingSet
from gangway.session import ensure_min_partitions

# A fit has converged once the next step's expected decrease in the objective is below this.
TOLERANCE = 1e-13

# A block's loss takes the log of a product of per-row factors <= 2, which must fit in a double.
_BLOCK_ROWS = 1000
_BLOCK_SCHEMA = "fold_no int, label double, size int, indices binary, numbers binary"

# Up to this cardinality, multiplying a column's one-hot slots is faster than a weight lookup.
_LOW_CARDINALITY_THRESHOLD = 32


class Solution(NamedTuple):
    classifier: Classifier
    objective: float


class _ScalingStats(NamedTuple):
    """Training statistics for one fit: row count, log odds, and per-feature mean and scale.

    `factor` is the inverse standard deviation, or 0 for a constant feature.
    """

    row_count: float
    log_odds: float
    mean: np.ndarray
    factor: np.ndarray

    def unscaled(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert the intercept and weights from the standardised to the original feature scale."""
        weights = coefficients[1:] * self.factor + 0.0
        return np.append(coefficients[0] - np.sum(weights * self.mean), weights)

    def scaled_gradient(self, sums: np.ndarray) -> np.ndarray:
        """Convert the gradient sum for raw features to the mean gradient for standardised ones."""
        return (
            np.append(sums[0], (sums[1:] - sums[0] * self.mean) * self.factor)
            / self.row_count
        )


SolutionMap = dict[tuple[Setting, int | None], Solution]


def fit_logistic_regressions(
    training: TrainingSet, settings: Sequence[Setting], held_out: Sequence[int | None]
) -> FittedClassifiers:
    """Fit one classifier per setting and held-out fold."""
    return {
        key: result.classifier
        for key, result in _solve(training, settings, held_out).items()
    }


def fit_regularisation_path(
    training: TrainingSet, settings: Sequence[Setting]
) -> list[Solution]:
    """Fit each setting on all rows and return its classifier and final objective value."""
    solutions = _solve(training, settings, [None])
    return [solutions[setting, None] for setting in settings]


def _solve(
    training: TrainingSet, settings: Sequence[Setting], held_out: Sequence[int | None]
) -> SolutionMap:
    """Fit every setting for each held-out fold.

    Settings that differ only in `max_iter` share one fit, snapshotted at different iterations.
    """
    groups: dict[tuple[float, float], list[Setting]] = {}
    for setting in settings:
        groups.setdefault((setting["penalty"], setting["l1_share"]), []).append(setting)
    check_model_size(len(groups) * len(held_out) * training.layout.width)

    df = ensure_min_partitions(training.rows)
    blocks = _pack_blocks(df, training.layout).persist()
    try:
        stats = _compute_scaling_stats(training, df, held_out)
        fits = [
            _FitState(group, *item)
            for group, item in product(groups.values(), stats.items())
        ]
        while active_fits := [fit for fit in fits if fit.waiting]:
            folds, trials = zip(*((fit.held_out, fit.trial()) for fit in active_fits))
            results = _losses_and_gradients(blocks, training.layout, folds, trials)
            for fit, sums in zip(active_fits, results):
                fit.advance(sums)
    finally:
        blocks.unpersist()
    return {key: solution for fit in fits for key, solution in fit.solved.items()}


class _FitState:
    """Optimisation state for one penalty and held-out fold, in standardised feature space."""

    def __init__(
        self, settings: list[Setting], held_out: int | None, scaling: _ScalingStats
    ):
        self.waiting = settings
        self.held_out = held_out
        self.solved = {}
        penalty = settings[0]["penalty"]
        l1_ratio = settings[0]["l1_share"]
        is_weight = np.arange(len(scaling.mean) + 1) > 0
        self._scaling = scaling
        self._ridge = penalty * (1 - l1_ratio) * is_weight
        self._search = QuasiNewtonOptimizer(
            scaling.log_odds * ~is_weight, penalty * l1_ratio * is_weight, TOLERANCE
        )

    def trial(self) -> np.ndarray:
        return self._scaling.unscaled(self._search.trial)

    def advance(self, sums: np.ndarray) -> None:
        """Apply the loss and gradient at `trial` and record solutions for finished settings."""
        optimizer, scaling = self._search, self._scaling
        l2_gradient = self._ridge * optimizer.trial
        loss = sums[0] / scaling.row_count + np.sum(l2_gradient * optimizer.trial) / 2
        optimizer.report(loss, scaling.scaled_gradient(sums[1:]) + l2_gradient)

        steps = np.inf if optimizer.is_done else optimizer.steps
        if finished := [
            setting for setting in self.waiting if setting["max_iter"] <= steps
        ]:
            intercept, *weights = scaling.unscaled(optimizer.point).tolist()
            classifier = Classifier(LOGISTIC_REGRESSION, intercept, tuple(weights))
            solution = Solution(classifier, float(optimizer.value))
            self.solved |= {(setting, self.held_out): solution for setting in finished}
            self.waiting = [
                setting for setting in self.waiting if setting not in finished
            ]


def _compute_scaling_stats(
    training: TrainingSet, df: DataFrame, held_out: Sequence[int | None]
) -> dict[int | None, _ScalingStats]:
    """Compute moments per fold and slot in one pass, then pool them for each training split."""
    layout = training.layout
    agg_funcs = (F.count, F.avg, F.var_pop, F.min, F.max)
    stats_rows = (
        df.select("fold_no", "label", F.inline(layout.entries(training.codes)))
        .groupBy("fold_no", F.coalesce("slot", F.lit(layout.width)))
        .agg(*(agg_func("value") for agg_func in agg_funcs), F.sum("label"))
        .collect()
    )
    moments = np.tile(
        [0.0, 0.0, 0.0, np.inf, -np.inf, 0.0], (training.folds, layout.width + 1, 1)
    )
    for fold, slot, *values in stats_rows:
        moments[fold, slot] = values

    def pool_moments(train_moments: np.ndarray) -> _ScalingStats:
        total, positives = train_moments[..., [0, -1]].sum((0, 1)) / len(training.codes)
        if not total:
            raise ValueError("there are no usable rows to train on")
        count, mean, variance, mins, maxs, _ = train_moments[:, :-1].transpose(2, 0, 1)
        zeros = total - count.sum(0)
        pooled_mean = (count * mean).sum(0) / total
        sum_sq = (count * (variance + (mean - pooled_mean) ** 2)).sum(
            0
        ) + zeros * pooled_mean**2
        has_variance = ((mins.min(0) < maxs.max(0)) | (zeros > 0)) & (sum_sq > 0)
        inv_variance = np.divide(
            total - 1, sum_sq, out=np.zeros_like(sum_sq), where=has_variance
        )
        # Single-class data gets log odds so extreme that the fit converges at its initial point.
        log_odds = np.log(max(positives, 1e-18) / max(total - positives, 1e-18))
        return _ScalingStats(total, log_odds, pooled_mean, np.sqrt(inv_variance))

    return {
        fold: pool_moments(moments[np.arange(training.folds) != fold])
        for fold in held_out
    }


def _pack_blocks(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Pack rows with the same fold and label into blocks.

    Each block stores `size` rows as a matrix of category indices and a matrix of numeric values.
    """
    num_categorical = len(layout.label_counts)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fold_no, label, *codes = (column.to_numpy() for column in batch.columns)
            group_keys, codes, blocks = 2 * fold_no + label, np.array(codes, float), []
            for key in np.unique(group_keys):
                group_idx = np.flatnonzero(group_keys == key)
                for row_idx in np.array_split(
                    group_idx, -(-len(group_idx) // _BLOCK_ROWS)
                ):
                    indices, numerics = np.split(
                        codes.take(row_idx, axis=1), [num_categorical]
                    )
                    matrices = indices.astype(np.int32).tobytes(), numerics.tobytes()
                    blocks.append(
                        (np.int32(key // 2), key % 2, np.int32(len(row_idx)), *matrices)
                    )
            yield pa.record_batch(
                [pa.array(column) for column in zip(*blocks)], schema.names
            )

    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    return df.mapInArrow(pack_partition, schema)


def _losses_and_gradients(
    blocks: DataFrame,
    layout: FeatureLayout,
    folds: Sequence[int | None],
    trials: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute each fit's summed log loss and gradient in one pass, excluding its held-out fold.

    High-cardinality columns use weight lookups, so the per-row cost does not grow with cardinality.
    """
    counts = layout.label_counts
    coefficients = np.array(trials)
    intercept_idx, *cat_idx, num_idx = np.split(
        np.arange(layout.width + 1), np.cumsum([1, *counts])
    )
    low_cardinality = [
        i for i, count in enumerate(counts) if count <= _LOW_CARDINALITY_THRESHOLD
    ]
    high_cardinality = [
        i for i, count in enumerate(counts) if count > _LOW_CARDINALITY_THRESHOLD
    ]
    dense_idx = np.concatenate(
        [intercept_idx, *(cat_idx[i] for i in low_cardinality), num_idx]
    )

    def evaluate_block(
        weights: np.ndarray, label: float, size: int, *matrices: bytes
    ) -> np.ndarray:
        indices = np.frombuffer(matrices[0], np.int32).reshape(-1, size)
        numerics = np.frombuffer(matrices[1], float).reshape(-1, size)
        one_hot = (indices[i] == np.arange(counts[i])[:, None] for i in low_cardinality)
        features = np.vstack([np.ones(size), *one_hot, numerics])
        sign = 1 - 2 * label

        # Compute the logit, then the probability, of the incorrect class for each fit and row.
        logits = sign * weights[:, dense_idx] @ features
        for i in high_cardinality:
            is_known = indices[i] < counts[i]
            logits += weights[:, cat_idx[i].take(indices[i], mode="clip")] * (
                sign * is_known
            )
        probs = np.abs(logits)
        np.exp(np.negative(probs, out=probs), out=probs)
        factors = 1 + probs
        np.maximum(probs, logits > 0, out=probs)
        probs /= factors
        loss = np.maximum(logits, 0, out=logits).sum(1) + np.log(factors.prod(1))

        gradient = np.empty_like(weights)
        gradient[:, dense_idx] = probs @ features.T
        for i in high_cardinality:
            cat_sums = [
                np.bincount(indices[i], fit_probs, counts[i] + 1)[:-1]
                for fit_probs in probs
            ]
            gradient[:, cat_idx[i]] = cat_sums
        return np.column_stack([loss, sign * gradient])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(folds), layout.width + 2))
        for block in (block for batch in batches for block in zip(*batch.columns)):
            fold_no, *block_data = (value.as_py() for value in block)
            fit_idx = np.flatnonzero([fold != fold_no for fold in folds])
            if len(fit_idx):
                sums[fit_idx] += evaluate_block(coefficients[fit_idx], *block_data)
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], ["position", "part"]
        )

    totals = (
        blocks.mapInArrow(sum_partition, "position bigint, part double")
        .groupBy("position")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    return totals.sort_by("position")["total"].to_numpy().reshape(len(folds), -1)
