"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned by the sort key, and each partition is offset by the totals of the
preceding ones. Only one row per partition is collected to the driver. The sort key must be unique.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gangway.functions.values import literal_array
from gangway.session import checkpoint_reliably

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`."""
    local_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    partitioned_df = _range_partition(df, order_by, local_index.alias(output_col))
    offsets = _compute_partition_offsets(partitioned_df, {output_col: F.lit(1)})[
        output_col
    ]
    return partitioned_df.withColumn(
        output_col, F.col(output_col) + _lookup_by_partition(offsets) + start
    ).drop("range_no")


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], counts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each named count; also return the grand totals."""
    partitioned_df = _range_partition(df, order_by)
    offsets = _compute_partition_offsets(partitioned_df, counts)
    window = Window.partitionBy("range_no").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: _lookup_by_partition(offsets[name]) + F.sum(count).over(window)
        for name, count in counts.items()
    }
    return partitioned_df.withColumns(totals).drop("range_no"), {
        name: offsets[name][-1] for name in counts
    }


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], *extra_cols: Column
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as `range_no`.

    Range bounds are sampled, so the result is checkpointed to keep partitions stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_reliably(
        sorted_df.select("*", F.spark_partition_id().alias("range_no"), *extra_cols)
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, counts: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return each count's starting offset per partition, followed by its grand total."""
    sums = [F.sum(count).alias(name) for name, count in counts.items()]
    sums_by_partition = {
        row.range_no: row
        for row in partitioned_df.groupBy("range_no").agg(*sums).collect()
    }
    zero_counts = dict.fromkeys(counts, 0)
    ordered_sums = [
        sums_by_partition.get(i, zero_counts)
        for i in range(max(sums_by_partition, default=-1) + 1)
    ]
    return {
        name: list(accumulate((row[name] for row in ordered_sums), initial=0))
        for name in counts
    }


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return literal_array(values, "bigint")[F.col("range_no")]
