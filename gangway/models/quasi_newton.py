"""OWL-QN (Andrew and Gao, 2007): L-BFGS for a smooth function plus an L1 penalty.

Each step needs only a function value and a gradient. The caller computes them, so that multiple
optimisers can share one pass over the data.
"""

from collections import deque

import numpy as np

_HISTORY_SIZE = 20
_MAX_BACKTRACKS = 25


class QuasiNewtonOptimizer:
    """OWL-QN minimiser with an ask-and-tell interface.

    Call `report` with the smooth term's value and gradient at `trial` until `is_done`. `point` is
    the best iterate after `steps` iterations, and `value` is its objective including the penalty.
    """

    def __init__(self, start: np.ndarray, l1: np.ndarray | float, tolerance: float):
        self.point = self.trial = start
        self.value = np.inf
        self.steps = -1
        self.is_done = False
        self._l1 = np.broadcast_to(l1, start.shape)
        self._tolerance = tolerance
        self._gradient = self._slope = self._direction = np.zeros(len(start))
        self._history = deque(maxlen=_HISTORY_SIZE)
        self._halvings = 0

    def report(self, smooth_value: float, gradient: np.ndarray) -> None:
        value = smooth_value + _dot(self._l1, np.abs(self.trial))
        step = self.trial - self.point
        if value <= self.value + 1e-4 * min(0, _dot(self._slope, step)):
            self._history.append((step, gradient - self._gradient))
            self.point, self.value, self._gradient = self.trial, value, gradient
            self.steps, self._halvings = self.steps + 1, 0
            self._choose_direction()
        else:
            self._halvings += 1
            self._direction = self._direction / 2

        # Orthant projection: clip penalised coordinates to zero instead of letting them change sign.
        orthant = np.where(self.point == 0, -np.sign(self._slope), np.sign(self.point))
        self.trial = self.point + self._direction
        self.trial[(self._l1 > 0) & (np.sign(self.trial) != orthant)] = 0
        expected_decrease = -_dot(self._slope, self._direction)
        has_converged = expected_decrease <= self._tolerance * max(1, abs(self.value))
        self.is_done = has_converged or self._halvings > _MAX_BACKTRACKS

    def _choose_direction(self) -> None:
        point, gradient = self.point, self._gradient
        subgrad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - self._l1, 0)
        self._slope = np.where(
            point == 0, subgrad_at_zero, gradient + self._l1 * np.sign(point)
        )
        is_free = (point != 0) | (self._slope != 0)

        # L-BFGS two-loop recursion, restricted to coordinates the L1 penalty does not fix at zero.
        pairs = [
            (step * is_free, grad_diff * is_free) for step, grad_diff in self._history
        ]
        pairs = [
            (*pair, curvature) for pair in pairs if (curvature := _dot(*pair)) > 1e-30
        ]
        direction, alphas = -self._slope, []
        for step, grad_diff, curvature in reversed(pairs):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if pairs:
            _, grad_diff, curvature = pairs[-1]
            direction *= curvature / _dot(grad_diff, grad_diff)
        else:
            direction /= np.sqrt(_dot(direction, direction)) or 1
        for (step, grad_diff, curvature), alpha in zip(pairs, reversed(alphas)):
            direction += (alpha - _dot(grad_diff, direction) / curvature) * step

        direction[(self._l1 > 0) & (point == 0) & (direction * self._slope >= 0)] = 0
        self._direction = direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose idle threads would compete with Spark for cores."""
    return float(np.einsum("i,i", left, right))
