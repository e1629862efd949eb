"""Bin numeric columns using exact value counts to get candidate split thresholds for trees."""

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import literal_array, sql_double
from gangway.operators.ordering import add_running_totals
from gangway.session import checkpoint_reliably

# The default number of bins per numeric column.
MAX_BINS = 32

_QUANTILES_PER_BIN = 32


def check_bin_count(max_bins: int) -> None:
    """Validate `max_bins`. It is capped at 256 because tasks store a bin index in one byte."""
    if not 2 <= max_bins <= 256:
        raise ValueError("max_bins must be between 2 and 256")


def fit_bin_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute the upper bin edges for each column.

    Only evenly spaced quantiles are collected to the driver. Quantiles over rows capture every
    frequent value, and quantiles over distinct values capture those a frequent value would mask.
    """
    check_bin_count(max_bins)
    if not columns:
        return []
    melted_df = df.select(
        F.posexplode(F.array(*columns)).alias("column_no", "value")
    ).dropna()
    counts_df = checkpoint_reliably(melted_df.groupBy("column_no", "value").count())
    column_totals = (
        counts_df.groupBy("column_no").agg(F.sum("count"), F.count("*")).collect()
    )
    strides = np.ones((len(columns), 2), np.int64)
    for column_idx, *totals in column_totals:
        strides[column_idx] += np.array(totals) // (_QUANTILES_PER_BIN * max_bins)
    row_stride, value_stride = (
        literal_array(column_strides, "bigint")[F.col("column_no")]
        for column_strides in strides.T.tolist()
    )

    rank_increments = {"row_rank": F.col("count"), "value_rank": F.lit(1)}
    ranked_df, _ = add_running_totals(
        counts_df, ["column_no", "value"], rank_increments
    )
    is_row_quantile = ranked_df.row_rank % row_stride < F.col("count")
    is_value_quantile = ranked_df.value_rank % value_stride == 0
    quantiles = (
        ranked_df.filter(is_row_quantile | is_value_quantile)
        .toArrow()
        .sort_by("value_rank")
    )
    quantiles = quantiles.append_column(
        "rows", [np.diff(quantiles["row_rank"].to_numpy(), prepend=0)]
    )
    column_quantiles = (
        quantiles.filter(pc.field("column_no") == column_idx)
        for column_idx in range(len(columns))
    )
    return [
        _compute_equal_frequency_edges(
            table["value"].to_numpy(), table["rows"].to_numpy(), max_bins
        )
        for table in column_quantiles
    ]


def assign_bin(column: str, edges: np.ndarray) -> Column:
    """Return the index of the first edge at or above the column's value, using binary search."""

    def build_search_expr(edges: np.ndarray, first_bin: int) -> str:
        if len(edges) == 1:
            return str(first_bin)
        lower, upper = np.array_split(edges, 2)
        lower_expr = build_search_expr(lower, first_bin)
        upper_expr = build_search_expr(upper, first_bin + len(lower))
        return f"IF({column} <= {sql_double(lower[-1])}, {lower_expr}, {upper_expr})"

    return F.expr(build_search_expr(edges, 0))


def _compute_equal_frequency_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Greedily compute roughly equal-frequency bin edges, with at least one value per bin.

    A value whose count exceeds the target bin size gets its own bin and is excluded when sizing
    the others. Edges are midpoints between adjacent values: a threshold exactly on a frequent
    value, such as an imputed mean, would flip its rows to the other branch after a rounding change.
    """
    if not len(values):
        return np.zeros(1)
    bin_ends = [0]
    while bin_ends[-1] < len(values):
        remaining_counts = counts[bin_ends[-1] :]
        remaining_bins = max_bins + 1 - len(bin_ends)
        top_k_totals = np.cumsum(
            [0, *np.sort(remaining_counts)[::-1][: remaining_bins - 1]]
        )
        target_size = np.min(
            (remaining_counts.sum() - top_k_totals)
            / (remaining_bins - np.arange(len(top_k_totals)))
        )
        bin_ends.append(
            bin_ends[-1]
            + max(
                1,
                np.searchsorted(
                    np.cumsum(remaining_counts) - remaining_counts / 2, target_size
                ),
            )
        )
    candidate_edges = np.append(values[:-1] / 2 + values[1:] / 2, values[-1])
    return np.unique(candidate_edges[np.array(bin_ends[1:]) - 1])
