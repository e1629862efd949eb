"""Sparse feature matrices and the optimiser used to fit the linear text classifiers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from gangway.llm.arrays import lengths_to_offsets
from gangway.models.quasi_newton import QuasiNewtonOptimizer

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format, with row offsets in `bounds`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(block.bounds) for block in blocks])
            ),
            np.concatenate([block.columns for block in blocks]),
            np.concatenate([block.values for block in blocks]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        sums = np.zeros(len(self.bounds) - 1)
        nonempty = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty] = np.add.reduceat(
            weights[self.columns] * self.values, self.bounds[nonempty]
        )
        return sums

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the matrix-vector product `X.T @ vector`, of length `num_columns`."""
        products = np.repeat(vector, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, products, num_columns)


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    l1: np.ndarray | float = 0.0,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise `objective` plus an L1 penalty. `objective` returns its value and gradient."""
    optimiser = QuasiNewtonOptimizer(initial_params, l1, tolerance)
    while not optimiser.is_done and optimiser.steps < max_steps:
        optimiser.report(*objective(optimiser.trial))
    return optimiser.point
