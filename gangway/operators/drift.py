"""Detect data drift against a baseline: mean shifts and unseen categories.

New rows are first reduced to additive aggregates. This works for both batch and streaming input,
and only the aggregates, never the raw rows, are compared with the baseline's categories.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import any_of, as_category, finite_or_null, literal_array
from gangway.operators.profiling import learn_means
from gangway.roles import Roles
from gangway.session import run_concurrently
from gangway.sources.tables import replace_table

logger = logging.getLogger(__name__)

# Relative change from the baseline mean above which drift is flagged.
DRIFT_THRESHOLD = 0.15

# The names of the two tests in a drift report.
MEAN_SHIFT = "Mean Shift"
UNSEEN_CATEGORY_CHECK = "Unseen Category Check"

# Up to this many known values are sent to every task as a literal. Larger sets use a salted join.
MAX_LISTED_VALUES = 1000
VALUE_SHARDS = 32


@dataclass(frozen=True)
class Baseline:
    """The means of the numeric columns and the distinct values of each monitored column.

    Values are held in a list for low-cardinality columns, otherwise in a DataFrame with a `known`
    column.
    """

    means: dict[str, float]
    values: dict[str, list[str | None] | DataFrame]

    @classmethod
    def learn(cls, df: DataFrame, roles: Roles) -> "Baseline":
        def get_distinct_values(column: str) -> list[str | None] | DataFrame:
            distinct_df = df.select(as_category(column).alias("known")).distinct()
            collected = (
                distinct_df.limit(MAX_LISTED_VALUES + 1).toArrow()["known"].to_pylist()
            )
            return collected if len(collected) <= MAX_LISTED_VALUES else distinct_df

        steps = [partial(learn_means, df, roles.numeric)]
        steps += [partial(get_distinct_values, column) for column in roles.watched]
        means, *values = run_concurrently(df.sparkSession, steps)
        return cls(means, dict(zip(roles.watched, values)))

    @property
    def tally_key(self) -> list[str]:
        """The grouping columns that `aggregate_drift_stats` uses for the monitored categories."""
        return [f"{column}_value" for column in self.values]

    def stored(self, path: str) -> "Baseline":
        """Materialize the value DataFrames so a stream does not recompute them per micro-batch."""
        materialized = {
            column: replace_table(known_values, f"{path}/{column}")
            for column, known_values in self.values.items()
            if isinstance(known_values, DataFrame)
        }
        return replace(self, values=self.values | materialized)


def mean_has_shifted(
    new_mean: Column,
    baseline_mean: Column,
    threshold: float = DRIFT_THRESHOLD,
    decimals: int | None = None,
) -> Column:
    """Check whether the relative change exceeds `threshold`; false for a non-positive baseline.

    `decimals` rounds the change first, for means such as proportions that can hit the threshold
    exactly.
    """
    relative_change = F.try_divide(F.abs(new_mean - baseline_mean), baseline_mean)
    if decimals is not None:
        relative_change = F.round(relative_change, decimals)
    return (
        (baseline_mean > 0) & ~F.isnan(relative_change) & (relative_change > threshold)
    )


def aggregate_drift_stats(
    df: DataFrame, baseline: Baseline, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row counts and finite-value sums and counts, per group and monitored category."""
    sums = [
        F.sum(finite_or_null(column)).alias(f"{column}_sum")
        for column in baseline.means
    ]
    counts = [
        F.count(finite_or_null(column)).alias(f"{column}_count")
        for column in baseline.means
    ]
    categories = [
        as_category(c).alias(name)
        for c, name in zip(baseline.values, baseline.tally_key)
    ]
    return df.groupBy(*by, *categories).agg(
        F.count("*").alias("row_count"), *sums, *counts
    )


def evaluate_drift(
    stats_df: DataFrame,
    baseline: Baseline,
    by: Sequence[str] = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare aggregated statistics with the baseline and return one result row per group.

    The columns are `row_count`; `<column>_mean` (0 without finite values) and `<column>_drift`
    per numeric column; the sorted array `unseen_<column>` per monitored column, which treats null
    as a regular value; and `overall_drift`.
    """
    unseen_aggs = []
    for column, known_values in baseline.values.items():
        value = F.col(f"{column}_value")
        stats_df = _mark_unseen(
            stats_df, value, known_values, by, f"{column}_is_unseen"
        )
        # Wrap the value in a struct because collect_set drops nulls.
        wrapped = F.when(F.col(f"{column}_is_unseen"), F.struct(value.alias("value")))
        unseen_aggs.append(
            F.sort_array(F.collect_set(wrapped)["value"]).alias(f"unseen_{column}")
        )

    def compute_mean(column):
        mean = F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))
        return F.coalesce(mean, F.lit(0.0)).alias(f"{column}_mean")

    row_count = F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")
    summary_df = stats_df.groupBy(*by).agg(
        row_count, *map(compute_mean, baseline.means), *unseen_aggs
    )
    shift_flags = {
        column: mean_has_shifted(
            F.col(f"{column}_mean"), F.lit(baseline_mean), threshold
        )
        for column, baseline_mean in baseline.means.items()
    }
    unseen_flags = [F.size(f"unseen_{column}") > 0 for column in baseline.values]
    return summary_df.select(
        *by,
        "row_count",
        *(f"{column}_mean" for column in baseline.means),
        *(flag.alias(f"{column}_drift") for column, flag in shift_flags.items()),
        *(f"unseen_{column}" for column in baseline.values),
        any_of([*shift_flags.values(), *unseen_flags]).alias("overall_drift"),
    )


def detect_drift_by_group(
    df: DataFrame,
    baseline: Baseline,
    by: Sequence[str] = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return `evaluate_drift` results per group, or for the whole DataFrame if `by` is empty."""
    return evaluate_drift(
        aggregate_drift_stats(df, baseline, by), baseline, by, threshold
    )


def drift_report(
    df: DataFrame, baseline: Baseline, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return one row per numeric and monitored column with its test, statistics and result."""

    def build_entry(
        feature, test, detected, baseline_mean=None, new_mean=None, unseen=None
    ):
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(test).alias("test"),
            F.lit(baseline_mean).cast("double").alias("baseline_mean"),
            F.lit(new_mean).cast("double").alias("new_data_mean"),
            F.lit(unseen).cast("array<string>").alias("unseen_values"),
            detected.alias("drift_detected"),
        )

    entries = [
        build_entry(
            column, MEAN_SHIFT, F.col(f"{column}_drift"), mean, F.col(f"{column}_mean")
        )
        for column, mean in baseline.means.items()
    ]
    for column in baseline.values:
        unseen = F.col(f"unseen_{column}")
        entries.append(
            build_entry(
                column, UNSEEN_CATEGORY_CHECK, F.size(unseen) > 0, unseen=unseen
            )
        )
    results_df = detect_drift_by_group(df, baseline, threshold=threshold)
    return results_df.select(F.inline(F.array(*entries)), "overall_drift")


def publish_drift_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON report at `path`, log a warning on drift, and return the report."""
    saved_df = replace_table(report_df, path, file_format="json")
    drifted = [
        row.feature
        for row in saved_df.filter("drift_detected").select("feature").collect()
    ]
    if drifted:
        logger.warning("Drift alert for %s; see %s", ", ".join(drifted), path)
    return saved_df


def _mark_unseen(
    stats_df: DataFrame,
    value: Column,
    known_values: list[str | None] | DataFrame,
    by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a boolean column that flags values missing from `known_values`.

    The join is salted to avoid skew, since a frequent value has a row in nearly every group.
    """
    if isinstance(known_values, list):
        known_array = literal_array(
            [text for text in known_values if text is not None], "string"
        )
        is_known = F.coalesce(
            F.array_contains(known_array, value), F.lit(None in known_values)
        )
        return stats_df.withColumn(output_col, ~is_known)

    num_shards = VALUE_SHARDS if by else 1
    replicated_df = known_values.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    shard_matches = F.col("shard") == F.pmod(F.hash(value, *by), F.lit(num_shards))
    joined_df = stats_df.join(
        replicated_df, value.eqNullSafe(F.col("known")) & shard_matches, "left"
    )
    return joined_df.withColumn(output_col, F.col("shard").isNull()).drop(
        "known", "shard"
    )
