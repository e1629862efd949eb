"""Column summary statistics, each computed in a single scan of only the requested columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import as_category, finite_or_null, finite_mean

# 2**14 registers give a HyperLogLog sketch of about 16 KB with a standard error of 0.8%.
SKETCH_BITS = 14


def learn_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, or 0 if there are none."""
    if not columns:
        return {}
    return dict(
        zip(columns, rows.agg(*(finite_mean(column) for column in columns)).first())
    )


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of statistics per column. Null, NaN and infinite values count as missing."""

    def build_stats(column):
        value = finite_or_null(column)
        return F.struct(
            F.lit(column).alias("feature"),
            F.count(value).alias("value_count"),
            (F.count("*") - F.count(value)).alias("missing_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary_df = rows.agg(F.array(*map(build_stats, columns)).alias("columns"))
    return summary_df.select(F.inline("columns"))


def estimate_distinct(
    datasets: Mapping[str, DataFrame], columns: Sequence[str], combined_name: str
) -> DataFrame:
    """Estimate each column's distinct non-null count, per dataset and across all datasets.

    Only fixed-size HyperLogLog sketches are shuffled, never values. The combined estimate merges
    the per-dataset sketches instead of rescanning the data.
    """

    def build_sketch(column):
        # Hash first because the sketch ignores empty strings, which count as values here.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(as_category(column)))
        return F.struct(
            F.lit(column).alias("feature"),
            F.count(column).alias("value_count"),
            F.hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        )

    sketches = F.array(*map(build_sketch, columns)).alias("columns")
    sketches_df = union_datasets(
        {
            name: rows.agg(sketches).select(F.inline("columns"))
            for name, rows in datasets.items()
        }
    )
    return (
        sketches_df.withColumn(
            "dataset", F.explode(F.array("dataset", F.lit(combined_name)))
        )
        .groupBy("dataset", "feature")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all datasets, prepending a `dataset` column with the source dataset's name."""
    tagged_dfs = (
        rows.select(F.lit(name).alias("dataset"), "*")
        for name, rows in datasets.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
