"""Naive reference implementations that share no code with the library under test."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np

CATEGORICAL = ("pclass", "sex", "embarked")
NUMERIC = ("age", "fare")


def filter_usable(rows: list[dict]) -> list[dict]:
    scorable_rows = (row for row in rows if None not in (row["sibsp"], row["parch"]))
    return [row for row in scorable_rows if row["survived"] in (0, 1)]


def get_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["survived"] for row in rows])


def build_feature_vectors(train_rows: list[dict], rows: list[dict]) -> np.ndarray:
    """Build the feature vectors of `rows` with preprocessing fitted on `train_rows`."""

    def is_finite(value):
        return value is not None and math.isfinite(value)

    features = []
    for column in CATEGORICAL:
        counts = Counter(
            str(row[column]) for row in train_rows if row[column] is not None
        )
        for label in sorted(counts, key=lambda label: (-counts[label], label)):
            features.append(
                [row[column] is not None and str(row[column]) == label for row in rows]
            )
    for column in NUMERIC:
        mean = fmean(
            [row[column] for row in train_rows if is_finite(row[column])] or [0]
        )
        features.append(
            [row[column] if is_finite(row[column]) else mean for row in rows]
        )
    family_sizes = [row["sibsp"] + row["parch"] + 1 for row in rows]
    return np.array(
        [*features, family_sizes, [size == 1 for size in family_sizes]], float
    ).T


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pos = scores[labels == 1, None]
    neg = scores[labels == 0]
    return (
        float(((pos > neg) + (pos == neg) / 2).mean())
        if pos.size and neg.size
        else None
    )


def group_survival_rates(rows: list[dict]) -> dict[tuple, float]:
    """Return the survival rate per (sex, class), for use as a baseline model."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["sex"], row["pclass"]].append(row["survived"])
    return {group: fmean(labels) for group, labels in groups.items()}


def min_expected_auc(train_rows: list[dict], test_rows: list[dict]) -> float:
    """Return the AUC of the `group_survival_rates` baseline, minus a margin for sampling noise."""
    rates = group_survival_rates(train_rows)
    scores = [rates.get((row["sex"], row["pclass"]), -1) for row in test_rows]
    return auc(scores, get_labels(test_rows)) - 2 / math.sqrt(len(test_rows))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def objective(x, y, intercept, weights, reg_param, l1_ratio) -> float:
    log_odds = intercept + x @ weights
    scaled_weights = weights * x.std(0, ddof=1)
    penalty = (
        l1_ratio * np.abs(scaled_weights).sum()
        + (1 - l1_ratio) / 2 * scaled_weights @ scaled_weights
    )
    return float(
        (np.logaddexp(0, log_odds) - y * log_odds).mean() + reg_param * penalty
    )


def fit_logistic_regression(
    x, y, reg_param=0.01, l1_ratio=0.0
) -> tuple[float, np.ndarray]:
    """Find the intercept and weights that minimise `objective` by proximal gradient descent."""
    std = np.where(np.ptp(x, axis=0) > 0, x.std(0, ddof=1), np.inf)
    z = (x - x.mean(0)) / std
    step_size = 4 / max(1, np.linalg.eigvalsh(z.T @ z / len(z))[-1])
    intercept = 0.0
    scaled_weights = np.zeros(x.shape[1])
    for _ in range(10_000):
        error = sigmoid(intercept + z @ scaled_weights) - y
        intercept -= step_size * error.mean()
        updated = scaled_weights - step_size * z.T @ error / len(z)
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_param * l1_ratio, 0
        )
        scaled_weights = soft_thresholded / (1 + step_size * reg_param * (1 - l1_ratio))
    return intercept - scaled_weights / std @ x.mean(0), scaled_weights / std


def impurity(labels: np.ndarray, criterion: str) -> float:
    """Return the Gini impurity or entropy of `labels`, weighted by row count."""
    class_probabilities = [p for p in (labels.mean(), 1 - labels.mean()) if p > 0]
    terms = [
        p * (1 - p) if criterion == "gini" else -p * math.log(p)
        for p in class_probabilities
    ]
    return len(labels) * sum(terms)


def best_split_gain(x, y, thresholds, criterion: str, min_leaf_rows: int) -> float:
    """Return the largest impurity decrease of any split on the given per-feature thresholds."""
    left_masks = (
        x[:, feature_index] <= value
        for feature_index, values in enumerate(thresholds)
        for value in values
    )
    valid_masks = (
        mask
        for mask in left_masks
        if min_leaf_rows <= mask.sum() <= len(y) - min_leaf_rows
    )
    return max((gain(y, mask, criterion) for mask in valid_masks), default=0.0)


def gain(y: np.ndarray, left_mask: np.ndarray, criterion: str) -> float:
    return (
        impurity(y, criterion)
        - impurity(y[left_mask], criterion)
        - impurity(y[~left_mask], criterion)
    )


def predict_tree(nodes: list[dict], vector: np.ndarray) -> float:
    """Traverse a serialized tree and return the leaf value for one feature vector."""
    node = nodes[0]
    while node.get("slot") is not None:
        goes_left = vector[node["slot"]] <= node["threshold"]
        node = nodes[node["left_node" if goes_left else "right_node"]]
    return node["leaf_value"]
