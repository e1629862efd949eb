"""Aggregate training rows into label counts per combination of bins, called a *cell*.

A tree that splits only on bin edges cannot distinguish rows within a cell, so training on the
counts produces the same tree as training on the rows. The number of cells is bounded by the number
of bin combinations, so passes after the initial aggregation do not scale with the input row count.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import literal_array
from gangway.models.bins import assign_bin, fit_bin_edges
from gangway.models.classifier import Trees
from gangway.models.layout import FeatureLayout
from gangway.session import checkpoint_reliably

CELLS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Cells:
    """A `table` of encoded features, with numeric values binned, and the upper bin `edges`.

    Each cell has `negatives` and `positives` arrays holding that label's row count per fold.
    """

    table: DataFrame
    size: int
    partitions: int
    layout: FeatureLayout
    edges: list[np.ndarray]

    @classmethod
    def count(
        cls, df: DataFrame, layout: FeatureLayout, folds: int, max_bins: int
    ) -> "Cells":
        """Aggregate a DataFrame of `fold_no`, `label` and encoded features into cells.

        One scan computes the bin edges and a second computes the counts. Both are exact, so the
        result does not depend on the input partitioning.
        """
        numeric_cols = layout.code_names[len(layout.label_counts) :]
        edges = fit_bin_edges(df, numeric_cols, max_bins)

        def count_per_fold(label: int):
            count_exprs = (
                f"count_if(label = {label} AND fold_no = {fold})"
                for fold in range(folds)
            )
            return F.expr(f"array({', '.join(count_exprs)})")

        counts_df = checkpoint_reliably(
            df.withColumns(
                {
                    name: assign_bin(name, col_edges)
                    for name, col_edges in zip(numeric_cols, edges)
                }
            )
            .groupBy(*layout.code_names)
            .agg(
                count_per_fold(0).alias("negatives"),
                count_per_fold(1).alias("positives"),
            )
        )
        num_cells = counts_df.count()
        if not num_cells:
            raise ValueError("there are no usable rows to train on")
        num_partitions = math.ceil(num_cells / CELLS_PER_PARTITION)
        repartitioned_df = counts_df.repartition(num_partitions, *layout.code_names)
        cells_df = checkpoint_reliably(
            repartitioned_df.sortWithinPartitions(*layout.code_names)
        )
        return cls(cells_df, num_cells, num_partitions, layout, edges)

    def for_growing(self, shares: int) -> DataFrame:
        """Replicate every partition once per group of trees, with the group index in `share`."""
        replicas = (
            self.table.withColumn("share", F.lit(share)) for share in range(shares)
        )
        return reduce(DataFrame.union, replicas)

    def by_label(self) -> DataFrame:
        """Return one row per cell and observed `label`, with total `rows` and `per_fold` counts."""
        by_label = F.posexplode(F.array("negatives", "positives")).alias(
            "label", "per_fold"
        )
        total = F.aggregate("per_fold", F.lit(0.0), lambda acc, count: acc + count)
        labelled_df = self.table.select(*self.layout.code_names, by_label)
        return labelled_df.withColumn("rows", total).filter(F.col("rows") > 0)

    def for_validation(self) -> DataFrame:
        """Return label counts per cell and `fold_no`, with each bin replaced by its upper edge."""
        numeric_cols = self.layout.code_names[len(self.layout.label_counts) :]
        upper_edges = {
            name: literal_array(col_edges.tolist(), "double")[F.col(name)]
            for name, col_edges in zip(numeric_cols, self.edges)
        }
        by_fold = F.posexplode(F.arrays_zip("negatives", "positives")).alias(
            "fold_no", "counts"
        )
        return (
            self.table.withColumns(upper_edges)
            .select(*self.layout.code_names, by_fold)
            .select(*self.layout.code_names, "fold_no", "counts.*")
            .filter("negatives + positives > 0")
        )

    def unbinned(self, trees: Trees) -> Trees:
        """Convert the trees' split thresholds from bin indices to equivalent feature values."""
        thresholds = np.full(len(trees.threshold), 0.5)
        for slot, col_edges in enumerate(
            self.edges, start=self.layout.first_number_slot
        ):
            splits_on_slot = trees.slot == slot
            thresholds[splits_on_slot] = col_edges[
                trees.threshold[splits_on_slot].astype(int)
            ]
        return trees._replace(threshold=thresholds)
