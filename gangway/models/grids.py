"""Classifier families and hyperparameter grids for model search."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

LOGISTIC_REGRESSION = "LogisticRegression"
DECISION_TREE = "DecisionTree"
RANDOM_FOREST = "RandomForest"
BOOSTED_TREES = "GBT"

# In order of precedence when scores tie.
FAMILIES = (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES)

ParamGrids = Mapping[str, Mapping[str, Sequence]]

# Candidate values for the full grid search: 24 + 24 + 24 + 8 settings.
FULL_GRIDS: ParamGrids = {
    LOGISTIC_REGRESSION: {
        "penalty": [0.001, 0.01, 0.1, 1.0],
        "l1_share": [0.0, 0.5, 1.0],
        "max_iter": [50, 100],
    },
    DECISION_TREE: {
        "max_depth": [3, 5, 10, 15],
        "min_leaf_rows": [1, 2, 5],
        "impurity": ["gini", "entropy"],
    },
    RANDOM_FOREST: {
        "num_trees": [50, 100],
        "max_depth": [5, 10],
        "slot_subset": ["sqrt", "log2"],
        "min_leaf_rows": [1, 2, 4],
    },
    BOOSTED_TREES: {
        "rounds": [50, 25],
        "max_depth": [3, 5],
        "step_size": [0.05, 0.1],
    },
}

# Defaults for parameters omitted from a setting or grid.
DEFAULT_PARAMS = {
    LOGISTIC_REGRESSION: {"penalty": 0.01, "l1_share": 0.0, "max_iter": 100},
    DECISION_TREE: {"max_depth": 5, "min_leaf_rows": 1, "impurity": "gini"},
    RANDOM_FOREST: {
        "num_trees": 50,
        "max_depth": 5,
        "slot_subset": "sqrt",
        "min_leaf_rows": 1,
    },
    BOOSTED_TREES: {"rounds": 25, "max_depth": 3, "step_size": 0.1},
}

# Allowed values for non-numeric parameters.
PARAM_CHOICES = {"impurity": ("gini", "entropy"), "slot_subset": ("sqrt", "log2")}

# Parameters that must be positive integers.
INTEGER_PARAMS = {"max_iter", "max_depth", "min_leaf_rows", "num_trees", "rounds"}


@dataclass(frozen=True)
class Setting:
    """A classifier family and its hyperparameter values; `number` is its index in the grid."""

    family: str
    params: Mapping[str, Any] = field(hash=False)
    number: int = 0

    @classmethod
    def of(cls, family: str, number: int = 0, **params: Any) -> "Setting":
        if family not in DEFAULT_PARAMS:
            raise ValueError(
                f"unknown family {family!r}; choose from {', '.join(FAMILIES)}"
            )
        if unknown := params.keys() - DEFAULT_PARAMS[family].keys():
            raise ValueError(f"{family} has no parameter {', '.join(sorted(unknown))}")
        for name in params.keys() & PARAM_CHOICES.keys():
            if params[name] not in PARAM_CHOICES[name]:
                raise ValueError(f"{name} must be {' or '.join(PARAM_CHOICES[name])}")
        for name in params.keys() & INTEGER_PARAMS:
            if not isinstance(params[name], int) or params[name] < 1:
                raise ValueError(f"{name} must be a whole number of at least 1")
        return cls(family, {**DEFAULT_PARAMS[family], **params}, number)

    def __getitem__(self, name: str) -> Any:
        return self.params[name]

    def to_json(self) -> str:
        return json.dumps(self.params)


def expand_grids(grids: ParamGrids) -> list[Setting]:
    """Return every parameter combination for each family.

    Settings are numbered from 0 within a family, with the last parameter varying fastest.
    """
    return [
        Setting.of(family, index, **dict(zip(grid, values)))
        for family, grid in grids.items()
        for index, values in enumerate(product(*grid.values()))
    ]


def distinct_param_values(settings: Sequence[Setting], name: str) -> list:
    """Return the distinct values of a parameter across settings, in ascending order."""
    return sorted({setting[name] for setting in settings})


def max_param_value(settings: Sequence[Setting], name: str) -> int:
    return distinct_param_values(settings, name)[-1]
