"""Map-side histograms for tree training: aggregate a partition's cells by open node, slot and bin.

This is a partial aggregation. In SQL it would first explode every cell into one row per tree and
column, roughly ten thousand rows per cell for a random forest grid.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gangway.functions.draws import mix64, sample_poisson
from gangway.models.classifier import Trees
from gangway.models.layout import FeatureLayout

SCHEMA = "tree int, node int, slot int, bin int, row_count double, positives double"
_COLUMNS = [column.split()[0] for column in SCHEMA.split(",")]

TREES_PER_BATCH = 32

# Sentinel slots: one for node totals, one for rows with a null or unknown category.
WHOLE_NODE = -1
_NO_LABEL = -2


class SampleSpec(NamedTuple):
    """A training sample: the rows outside the held-out fold, bootstrapped if `draw` is set."""

    held_out: int | None
    draw: int | None = None

    def counts(self, fold_counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each cell's sampled row and positive counts from a (label, fold, cell) array.

        Bootstrapping draws each row Poisson(1) times, so a cell of n rows gets a Poisson(n) count.
        The draws are determined by `hashes`, indexed by label and cell.
        """
        by_label = fold_counts.sum(1) - (
            0 if self.held_out is None else fold_counts[:, self.held_out]
        )
        if self.draw is not None:
            by_label = sample_poisson(by_label, mix64(hashes + np.uint64(self.draw)))
        return np.array([by_label.sum(0), by_label[1]], float)


class Counters(NamedTuple):
    """A node's histogram layout: the node total, then one counter per value of each code.

    `starts` holds each code's offset; `slot` and `bin` identify each counter.
    A one-hot slot has a single bin, which counts the rows in its category.
    """

    starts: np.ndarray
    slot: np.ndarray
    bin: np.ndarray

    @classmethod
    def of(cls, layout: FeatureLayout, bin_counts: Sequence[int]) -> "Counters":
        offsets = []
        counters = [(WHOLE_NODE, 0)]
        slots = iter(range(layout.width))
        for label_count in layout.label_counts:
            offsets.append(len(counters))
            counters += [(slot, 0) for slot in (*islice(slots, label_count), _NO_LABEL)]
        for slot, bin_count in zip(slots, bin_counts):
            offsets.append(len(counters))
            counters += [(slot, bin_idx) for bin_idx in range(bin_count)]
        return cls(np.array(offsets), *np.array(counters).T)

    def of_cells(self, codes: np.ndarray) -> np.ndarray:
        """Return the counter indices each cell increments: the node total and one per code."""
        return np.vstack(
            [np.zeros(codes.shape[1], np.intp), codes + self.starts[:, None]]
        )


class TreeLevel(NamedTuple):
    """State for growing one level: partial trees, their samples and `open_nodes` sorted by tree.

    `tried` has one column of candidate split slots per open node; None allows all slots. Trees are
    split into `shares` shards so that all cores are used even with only a few large partitions.
    """

    layout: FeatureLayout
    counters: Counters
    samples: Sequence[SampleSpec]
    seed: int
    trees: Trees
    open_nodes: np.ndarray
    tree_of_node: np.ndarray
    tried: np.ndarray | None
    shares: int

    def count_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the non-zero histogram counts for a size-bounded `Cells.for_growing` partition."""
        if not (input_batches := list(batches)):
            return
        cells = pa.concat_batches(input_batches)
        for shard in cells["share"].unique().to_pylist():
            histograms = self._count_share(
                cells.filter(pc.equal(cells["share"], shard)), shard
            )
            while chunk := list(islice(histograms, TREES_PER_BATCH)):
                *keys, row_count, positives = (
                    np.concatenate(column) for column in zip(*chunk)
                )
                keys = [column.astype(np.int32) for column in keys]
                yield pa.record_batch([*keys, row_count, positives], _COLUMNS)

    def _count_share(
        self, cells: pa.RecordBatch, shard: int
    ) -> Iterator[list[np.ndarray]]:
        codes = np.array([cells[name].to_numpy() for name in self.layout.code_names])
        by_label = [
            cells[name].flatten().to_numpy() for name in ("negatives", "positives")
        ]
        fold_counts = np.array(
            [counts.reshape(len(cells), -1).T for counts in by_label]
        )
        # Draws depend only on the seed, label and codes, so partitioning does not affect them.
        label_seeds = mix64(np.array([[2 * self.seed], [2 * self.seed + 1]]))
        hashes = reduce(
            lambda acc, code: mix64(acc ^ code), codes.astype(np.uint64), label_seeds
        )
        shard_trees = np.array_split(np.unique(self.tree_of_node), self.shares)[shard]
        for block, features in self.layout.blocks(codes, np.uint8):
            block_arrays = (array[..., block] for array in (codes, fold_counts, hashes))
            yield from self._count_block(shard_trees, features, *block_arrays)

    def _count_block(
        self,
        shard_trees: np.ndarray,
        features: np.ndarray,
        codes: np.ndarray,
        fold_counts: np.ndarray,
        hashes: np.ndarray,
    ) -> Iterator[list[np.ndarray]]:
        cell_counters = self.counters.of_cells(codes)
        num_counters = len(self.counters.slot)
        node_positions = np.full(len(self.trees.slot), -1)
        node_positions[self.open_nodes] = np.arange(len(self.open_nodes))

        for sample, trees in groupby(shard_trees, lambda tree: self.samples[tree]):
            counts = sample.counts(fold_counts, hashes)
            sampled = np.flatnonzero(counts[0])
            sample_features = features.take(sampled, 0)
            sample_counters = cell_counters.take(sampled, 1)
            weights = np.tile(counts.take(sampled, 1), len(sample_counters))
            for tree in trees:
                # Number the tree's open nodes from 1. Cells in final leaves map to 0 and are dropped.
                offset = np.searchsorted(self.tree_of_node, tree) - 1
                positions = node_positions.take(self.trees.reach(tree, sample_features))
                keys = (
                    np.maximum(positions - offset, 0) * num_counters + sample_counters
                )
                keys, sums = _sum_by_key(keys.ravel(), weights, lowest=num_counters)
                local_pos, counter_idx = np.divmod(keys, num_counters)
                yield self._wanted(offset + local_pos, counter_idx, sums)

    def _wanted(
        self, positions: np.ndarray, counter_idx: np.ndarray, sums: list
    ) -> list[np.ndarray]:
        """Return the SCHEMA columns, filtered to the counters each node needs to choose a split."""
        slot = self.counters.slot[counter_idx]
        if self.tried is None:
            is_required = slot != _NO_LABEL
        else:
            is_required = (slot == WHOLE_NODE) | (
                self.tried.take(positions, 1) == slot
            ).any(0)
        idx = np.flatnonzero(is_required)
        node_keys = self.tree_of_node[positions[idx]], self.open_nodes[positions[idx]]
        return [
            *node_keys,
            slot[idx],
            self.counters.bin[counter_idx[idx]],
            *(row[idx] for row in sums),
        ]


def _sum_by_key(
    keys: np.ndarray, weights: np.ndarray, lowest: int
) -> tuple[np.ndarray, list]:
    """Return the distinct keys >= `lowest` and the per-key sums of each row of `weights`."""
    if keys.max(initial=0) > 8 * len(keys):
        distinct_keys, keys = np.unique(keys, return_inverse=True)
        in_range = distinct_keys >= lowest
        return distinct_keys[in_range], [
            np.bincount(keys, row)[in_range] for row in weights
        ]
    sums = [np.bincount(keys, row).astype(float, copy=False) for row in weights]
    nonzero_keys = lowest + np.flatnonzero(sums[0][lowest:] > 0)
    return nonzero_keys, [row[nonzero_keys] for row in sums]
