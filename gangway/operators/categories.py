"""Count, impute and compare categorical columns.

Columns are first unpivoted to (feature, category) rows, so any number of them needs only one scan
and one shuffle. Map-side aggregation prevents frequent values from causing skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import as_category


def melt_categories(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `feature` (column name) and `category` (value)."""
    pairs = [
        F.struct(F.lit(column).alias("feature"), as_category(column).alias("category"))
        for column in columns
    ]
    return rows.select(*keep, F.inline(F.array(*pairs)))


def count_categories(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` per (feature, category), treating null as its own category."""
    return (
        melt_categories(rows, columns, keep=by)
        .groupBy(*by, "feature", "category")
        .agg(F.count("*").alias("row_count"))
    )


def mark_modes(counts_df: DataFrame) -> DataFrame:
    """Add `is_mode` to the result of `count_categories`."""
    is_mode = F.coalesce(F.col("category") == F.col("mode"), F.lit(False))
    modes_df = F.broadcast(_compute_modes(counts_df))
    return counts_df.join(modes_df, "feature").select(
        *counts_df.columns, is_mode.alias("is_mode")
    )


def learn_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's most frequent non-null value as a string, or None if it has none.

    Ties resolve to the smallest value.
    """
    modes = (
        dict(_compute_modes(count_categories(rows, columns)).collect())
        if columns
        else {}
    )
    return {column: modes.get(column) for column in columns}


def fill_nulls_with_modes(
    rows: DataFrame, modes: Mapping[str, str | None], count_as: str | None = None
) -> DataFrame:
    """Impute nulls with the modes; `count_as` names a column for the number imputed per row."""
    fields = dict(zip(modes, rows.select(*modes).schema))
    fill_values = {column: mode for column, mode in modes.items() if mode is not None}
    if count_as:
        null_flags = (F.col(column).isNull().cast("int") for column in fill_values)
        rows = rows.withColumn(count_as, sum(null_flags, F.lit(0)))
    return rows.withColumns(
        {
            fields[column].name: F.coalesce(
                column, F.lit(mode).cast(fields[column].dataType)
            )
            for column, mode in fill_values.items()
        }
    )


def find_unseen_categories(
    baseline_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each (feature, category) in `new_df` but not in `baseline_df`, with its `row_count`.

    Uses a union and one aggregation instead of a join, so nulls need no special handling and
    neither side has to be small.
    """
    melted_dfs = [
        melt_categories(rows, columns, keep=[F.lit(is_new).alias("is_new")])
        for rows, is_new in ((baseline_df, False), (new_df, True))
    ]
    return (
        melted_dfs[0]
        .unionByName(melted_dfs[1])
        .groupBy("feature", "category")
        .agg(F.count("*").alias("row_count"), F.bool_and("is_new").alias("only_new"))
        .filter("only_new")
        .drop("only_new")
    )


def _compute_modes(counts_df: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("row_count"), "category")
    most_frequent = F.min(F.when(F.col("category").isNotNull(), sort_key))
    return counts_df.groupBy("feature").agg(most_frequent["category"].alias("mode"))
