"""A common representation for fitted classifiers of all four families.

A classifier is an intercept plus either one weight per feature slot or a weighted tree ensemble.
The registry stores this representation, so every family is loaded and scored the same way.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np

from gangway.models.grids import BOOSTED_TREES, LOGISTIC_REGRESSION
from gangway.session import limit

# Multiplier from raw score to log odds. For other families the raw score is the probability.
LOG_ODDS_FACTOR = {LOGISTIC_REGRESSION: 1.0, BOOSTED_TREES: 2.0}


def check_model_size(size: int) -> None:
    """Reject oversized models. Hyperparameters bound the size, so this catches extreme settings."""
    if size > limit("spark.gangway.maxShippedSize"):
        raise ValueError(
            f"{size:,} weights and nodes are more than spark.gangway.maxShippedSize"
        )


class Trees(NamedTuple):
    """An ensemble of weighted binary trees whose nodes are stored in shared flat arrays.

    Traversal takes `depth` steps from each root, moving to the first of a node's two `children` if
    the row's value at `slot` is at most `threshold`. Both children of a leaf point to the leaf
    itself, so further steps are no-ops.
    """

    roots: np.ndarray
    weights: np.ndarray
    depth: int
    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def from_structs(cls, trees: Sequence[Mapping[str, Any]]) -> "Trees":
        """Deserialize from one struct per tree, holding `tree_weight` and `nodes` (root first)."""
        roots, nodes, children = [], [], []
        for tree in trees:
            root = len(nodes)
            roots.append(root)
            nodes += tree["nodes"]
            children += [
                (
                    (node_idx, node_idx)
                    if node.get("slot") is None
                    else (root + node["left_node"], root + node["right_node"])
                )
                for node_idx, node in enumerate(tree["nodes"], start=root)
            ]

        def extract_field(name, dtype):
            return np.array([node.get(name) or 0 for node in nodes], dtype)

        roots = np.array(roots, np.intp)
        children = np.array(children, np.intp).reshape(-1, 2)
        return cls(
            roots,
            np.array([tree["tree_weight"] for tree in trees], float),
            _compute_max_depth(roots, children),
            extract_field("slot", np.intp),
            extract_field("threshold", float),
            children,
            extract_field("leaf_value", float),
        )

    def to_structs(self) -> list[dict[str, Any]]:
        """Serialize to one struct per tree, omitting unreachable nodes."""

        def append_subtree(nodes: list, node: int, remaining_depth: int) -> int:
            position = len(nodes)
            nodes.append({"leaf_value": float(self.value[node])})
            if remaining_depth and not self.is_leaf(node):
                left, right = [
                    append_subtree(nodes, child, remaining_depth - 1)
                    for child in self.children[node]
                ]
                split = {
                    "slot": int(self.slot[node]),
                    "threshold": float(self.threshold[node]),
                }
                nodes[position] = {**split, "left_node": left, "right_node": right}
            return position

        trees = [
            {"tree_weight": weight, "nodes": []} for weight in self.weights.tolist()
        ]
        for tree, root in zip(trees, self.roots):
            append_subtree(tree["nodes"], root, self.depth)
        return trees

    def is_leaf(self, node: int) -> bool:
        return self.children[node, 0] == node

    def reach(self, root: int, features: np.ndarray) -> np.ndarray:
        """Traverse one tree and return the terminal node for each row of the feature matrix."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        nodes = np.full(len(features), root)
        for _ in range(self.depth):
            goes_right = features.take(
                row_offsets + self.slot.take(nodes)
            ) > self.threshold.take(nodes)
            nodes = self.children.take(2 * nodes + goes_right)
        return nodes


def _compute_max_depth(roots: np.ndarray, children: np.ndarray) -> int:
    frontier = roots
    for depth in range(len(children) + 1):
        frontier = np.unique(children[frontier[children[frontier, 0] != frontier]])
        if not frontier.size:
            return depth
    raise ValueError("the nodes of a tree form a cycle")


class Classifier(NamedTuple):
    family: str
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    trees: Trees = Trees.from_structs([])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix.

        Terms are summed in a fixed order, so identical rows get identical results regardless of
        their position in a batch. Matrix multiplication would not guarantee this.
        """
        raw_scores = np.full(len(features), self.intercept)
        trees = self.trees
        for weight, values in zip(self.weights, features.T):
            raw_scores += weight * values
        for weight, root in zip(trees.weights, trees.roots):
            raw_scores += weight * trees.value.take(trees.reach(root, features))
        if self.family not in LOG_ODDS_FACTOR:
            return np.clip(raw_scores, 0.0, 1.0)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-LOG_ODDS_FACTOR[self.family] * raw_scores))
