"""Decision trees and random forests, trained on aggregated cells one level per Spark job.

MLlib draws a bootstrap weight for every input row and tree, so it cannot train a forest from
counts and would scan the full table for each level of each fit. Here, one pass over the cells grows
hundreds of trees by one level: tasks build histograms per node and bin, which are shuffled by node
to find the best splits. Only the splits are collected to the driver.

Trees are grown greedily and independently, so a shallower tree is a truncation of a deeper one and
a smaller forest is a prefix of a larger one. Among settings that differ only in depth or number of
trees, only the largest model is trained.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gangway.functions.values import sql_double
from gangway.models import histograms
from gangway.models.classifier import Classifier, Trees, check_model_size
from gangway.models.grids import (
    DECISION_TREE,
    RANDOM_FOREST,
    Setting,
    max_param_value,
    distinct_param_values,
)
from gangway.models.histograms import Counters, TreeLevel, SampleSpec
from gangway.models.training_set import PARALLEL_FITS, FittedClassifiers, TrainingSet
from gangway.session import run_concurrently

# A gain this small is rounding noise, not a better split.
MIN_GAIN = 1e-12

RULE_SCHEMA = (
    "node_id int, slot int, threshold double, row_count bigint, survivor_count bigint"
)

_SLOTS_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}

# SQL templates for the impurity of n rows with p positives, weighted by n.
_IMPURITY_EXPRESSIONS = {
    "gini": "2 * {p} * ({n} - {p}) / {n}",
    "entropy": "{p} * ln({n} / greatest({p}, 1)) + ({n} - {p}) * ln({n} / greatest({n} - {p}, 1))",
}


class TreeSpec(NamedTuple):
    sample: SampleSpec
    min_leaf_rows: int
    impurity: str = "gini"


def fit_decision_trees(
    training: TrainingSet, settings: Sequence[Setting], held_out: Sequence[int | None]
) -> FittedClassifiers:
    """Fit one tree per fold, impurity and leaf size in a single batch, then truncate per depth."""
    spec_by_key = {
        (setting, fold): TreeSpec(
            SampleSpec(fold), setting["min_leaf_rows"], setting["impurity"]
        )
        for fold, setting in product(held_out, settings)
    }
    specs = list(dict.fromkeys(spec_by_key.values()))
    trees, _ = grow_trees(training, specs, max_param_value(settings, "max_depth"))
    return {
        (setting, fold): _build_averaging_classifier(
            DECISION_TREE, trees, [specs.index(spec)], setting["max_depth"]
        )
        for (setting, fold), spec in spec_by_key.items()
    }


def fit_random_forests(
    training: TrainingSet, settings: Sequence[Setting], held_out: Sequence[int | None]
) -> FittedClassifiers:
    """Fit one forest per fold, leaf size and feature subset size, then truncate per setting."""

    def get_subset_size(setting: Setting) -> int:
        return max(
            1,
            math.ceil(_SLOTS_PER_SPLIT[setting["slot_subset"]](training.layout.width)),
        )

    def fit_group(fold: int | None, subset_size: int) -> FittedClassifiers:
        group = [
            setting for setting in settings if get_subset_size(setting) == subset_size
        ]
        draws = range(max_param_value(group, "num_trees"))
        leaf_sizes = distinct_param_values(group, "min_leaf_rows")
        specs = [
            TreeSpec(SampleSpec(fold, draw), leaf_size)
            for draw, leaf_size in product(draws, leaf_sizes)
        ]
        trees, _ = grow_trees(
            training,
            specs,
            max_param_value(group, "max_depth"),
            subset_size,
            len(fit_tasks),
        )

        forest_cache, classifiers = {}, {}
        for setting in group:
            num_trees, depth, leaf_size = (
                setting[name] for name in ("num_trees", "max_depth", "min_leaf_rows")
            )
            roots = [
                root
                for root, spec in enumerate(specs)
                if spec.min_leaf_rows == leaf_size
            ]
            forest = _build_averaging_classifier(
                RANDOM_FOREST, trees, roots[:num_trees], depth
            )
            classifiers[setting, fold] = forest_cache.setdefault(
                (num_trees, depth, leaf_size), forest
            )
        return classifiers

    fit_tasks = [
        partial(fit_group, *args)
        for args in product(held_out, set(map(get_subset_size, settings)))
    ]
    results = run_concurrently(training.spark, fit_tasks, PARALLEL_FITS)
    return {key: forest for result in results for key, forest in result.items()}


def fit_tree_rules(training: TrainingSet, setting: Setting) -> list[tuple]:
    """Fit a tree and return its nodes as RULE_SCHEMA rows; node k's children are 2k and 2k + 1."""
    spec = TreeSpec(SampleSpec(None), setting["min_leaf_rows"], setting["impurity"])
    tree, counts = grow_trees(training, [spec], setting["max_depth"])

    def iter_rules(node: int, node_id: int) -> Iterator[tuple]:
        if tree.is_leaf(node):
            yield node_id, None, None, *map(int, counts[node])
            return
        yield node_id, int(tree.slot[node]), float(tree.threshold[node]), *map(
            int, counts[node]
        )
        for side, child in enumerate(tree.children[node]):
            yield from iter_rules(child, 2 * node_id + side)

    return sorted(iter_rules(0, 1))


def grow_trees(
    training: TrainingSet,
    specs: Sequence[TreeSpec],
    max_depth: int,
    slots_per_split: int | None = None,
    concurrent_fits: int = 1,
) -> tuple[Trees, np.ndarray]:
    """Grow one tree per spec and return the trees with each node's row and positive counts.

    A tree's root index is its position in `specs`. The value of every node, including internal
    nodes, is its positive rate. `concurrent_fits` is the number of calls sharing the cores.
    """
    cells = training.cells
    builder = _TreeBuilder(len(specs))
    cores_per_fit = training.spark.sparkContext.defaultParallelism / concurrent_fits
    num_tree_groups = min(len(specs), math.ceil(cores_per_fit / cells.partitions))
    cells_df = cells.for_growing(num_tree_groups)
    counters = Counters.of(cells.layout, [len(edges) for edges in cells.edges])
    samples = [spec.sample for spec in specs]
    # Use one RNG per tree so that a tree does not depend on which others are grown with it.
    rngs = [
        np.random.default_rng([training.seed, sample.draw or 0]) for sample in samples
    ]

    def sample_slots() -> np.ndarray:
        open_node_counts = np.bincount(builder.tree_of_node)
        uniform_draws = [
            rng.random((slots_per_split, n)) for rng, n in zip(rngs, open_node_counts)
        ]
        return _sample_slot_subsets(np.hstack(uniform_draws), cells.layout.width)

    while builder.open_nodes.size and builder.trees.depth < max_depth:
        level = TreeLevel(
            cells.layout,
            counters,
            samples,
            training.seed,
            builder.trees,
            builder.open_nodes,
            builder.tree_of_node,
            tried=sample_slots() if slots_per_split else None,
            shares=num_tree_groups,
        )
        partial_counts_df = cells_df.mapInArrow(
            level.count_partition, histograms.SCHEMA
        )
        splits_df = find_best_splits(
            partial_counts_df, specs, cells.layout.first_number_slot
        )
        builder.add_level(splits_df.toArrow().sort_by("node"))

    row_count, positives = builder.counts.T
    binned_trees = builder.trees._replace(value=positives / np.maximum(row_count, 1))
    return cells.unbinned(binned_trees), builder.counts


def find_best_splits(
    partial_counts_df: DataFrame, specs: Sequence[TreeSpec], first_number_slot: int
) -> DataFrame:
    """Return the `slot` and `bin` of each node's best split, with total and left-child counts.

    Ties are broken by lowest slot, then bin. A node that no split improves gets a negative slot.
    Each window partition holds one node's bins, so its size is independent of the node's row count.
    """

    def build_gain_clause(impurity: str) -> str:
        count_exprs = [
            ("n", "p"),
            ("n_part", "p_part"),
            ("(n - n_part)", "(p - p_part)"),
        ]
        parent, child, sibling = (
            _IMPURITY_EXPRESSIONS[impurity].format(n=n, p=p) for n, p in count_exprs
        )
        return f"WHEN '{impurity}' THEN (({parent}) - (({child}) + ({sibling}))) / n"

    impurities = [spec.impurity for spec in specs]
    # `n_part` and `p_part` cover the rows in a one-hot slot's category, or up to a numeric bin.
    # Not splitting is also a candidate, represented by the node's totals row with gain MIN_GAIN.
    query = f"""
        WITH bins AS (
            SELECT node, tree, slot, bin, sum(row_count) AS row_count, sum(positives) AS positives
            FROM (SELECT * FROM {{partial_counts}} DISTRIBUTE BY node)
            GROUP BY node, tree, slot, bin),
        candidates AS (
            SELECT node, tree, slot, bin,
                   first(row_count) OVER in_node AS n, first(positives) OVER in_node AS p,
                   sum(row_count) OVER in_slot AS n_part, sum(positives) OVER in_slot AS p_part
            FROM bins
            WINDOW in_node AS (PARTITION BY node ORDER BY slot, bin ROWS UNBOUNDED PRECEDING),
                   in_slot AS (PARTITION BY node, slot ORDER BY bin ROWS UNBOUNDED PRECEDING)),
        rated AS (
            SELECT *, CASE
                WHEN slot = {histograms.WHOLE_NODE} THEN {sql_double(MIN_GAIN)}
                WHEN least(n_part, n - n_part) >= from_json(:leaf_sizes, 'array<int>')[tree]
                THEN CASE from_json(:impurities, 'array<string>')[tree]
                     {" ".join(map(build_gain_clause, sorted(set(impurities))))} END
                END AS gain
            FROM candidates),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY node ORDER BY gain DESC, slot, bin) AS place
            FROM rated)
        SELECT node, tree, slot, bin, n AS row_count, p AS positives,
               IF(slot < {first_number_slot}, n - n_part, n_part) AS left_row_count,
               IF(slot < {first_number_slot}, p - p_part, p_part) AS left_positives
        FROM ranked WHERE place = 1
    """
    tree_params = {
        "leaf_sizes": [spec.min_leaf_rows for spec in specs],
        "impurities": impurities,
    }
    query_args = {name: json.dumps(values) for name, values in tree_params.items()}
    return partial_counts_df.sparkSession.sql(
        query, query_args, partial_counts=partial_counts_df
    )


class _TreeBuilder:
    """Builds trees level by level, with bin-index thresholds, and tracks nodes left to split."""

    def __init__(self, num_trees: int):
        self.open_nodes = self.tree_of_node = np.arange(num_trees)
        self.trees = Trees.from_structs([])._replace(roots=self.open_nodes)
        self.counts = np.zeros((0, 2))
        self._add_leaves(np.zeros((num_trees, 2)))

    def add_level(self, splits: pa.Table) -> None:
        """Apply the result of `find_best_splits`. Impure children become the next open nodes."""

        def get_counts(table: pa.Table, prefix: str = "") -> np.ndarray:
            return np.column_stack(
                [table[f"{prefix}row_count"], table[f"{prefix}positives"]]
            )

        self.counts[splits["node"].to_numpy()] = get_counts(splits)
        valid_splits = splits.filter(pc.field("slot") != histograms.WHOLE_NODE)
        left_counts = get_counts(valid_splits, "left_")
        child_counts = np.hstack(
            [left_counts, get_counts(valid_splits) - left_counts]
        ).reshape(-1, 2)
        children = self._add_leaves(child_counts)
        parents = valid_splits["node"].to_numpy()

        self.trees = self.trees._replace(depth=self.trees.depth + 1)
        self.trees.slot[parents] = valid_splits["slot"]
        self.trees.threshold[parents] = valid_splits["bin"]
        self.trees.children[parents] = children.reshape(-1, 2)
        is_impure = (child_counts[:, 1] > 0) & (child_counts[:, 1] < child_counts[:, 0])
        self.open_nodes = children[is_impure]
        self.tree_of_node = valid_splits["tree"].to_numpy().repeat(2)[is_impure]

    def _add_leaves(self, counts: np.ndarray) -> np.ndarray:
        leaves = len(self.counts) + np.arange(len(counts))
        self.counts = np.vstack([self.counts, counts])
        check_model_size(len(self.counts))
        self.trees = self.trees._replace(
            slot=np.append(self.trees.slot, np.zeros_like(leaves)),
            threshold=np.append(self.trees.threshold, np.zeros_like(leaves)).astype(
                np.uint8
            ),
            children=np.vstack(
                [self.trees.children, np.column_stack([leaves, leaves])]
            ),
        )
        return leaves


def _sample_slot_subsets(uniform_draws: np.ndarray, num_slots: int) -> np.ndarray:
    """Sample slots without replacement for each column of `uniform_draws` (Floyd's algorithm)."""
    subsets = np.empty(uniform_draws.shape, np.int32)
    for step, max_slot in enumerate(range(num_slots - len(uniform_draws), num_slots)):
        candidate = (uniform_draws[step] * (max_slot + 1)).astype(np.int32)
        subsets[step] = np.where(
            (subsets[:step] == candidate).any(0), max_slot, candidate
        )
    return subsets


def _build_averaging_classifier(
    family: str, trees: Trees, roots: Sequence[int], max_depth: int
) -> Classifier:
    weights = np.full(len(roots), 1 / len(roots))
    truncated = trees._replace(
        roots=np.array(roots), weights=weights, depth=min(max_depth, trees.depth)
    )
    return Classifier(family, trees=truncated)
