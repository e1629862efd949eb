"""Feature drift and prediction drift detection for a model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_scorable
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.operators.drift import DRIFT_THRESHOLD, mean_has_shifted
from gangway.session import create_local_df, run_concurrently

# Rounding precision: a category's share is a ratio of counts and can shift by exactly the threshold.
SHARE_DECIMALS = 9


def slot_means(rows: DataFrame, preprocessor: Preprocessor) -> list[float]:
    """Return the mean of each feature slot over the scorable rows, or 0 if there are none.

    Aggregates codes instead of dense vectors, so the per-row cost does not grow with cardinality.
    """
    layout = preprocessor.layout
    codes = preprocessor.codes()
    entries_df = rows.filter(is_scorable(preprocessor.roles)).select(
        F.inline(layout.entries(codes))
    )
    slot_stats = entries_df.groupBy("slot").agg(F.sum("value"), F.count("*")).collect()
    sums = {slot: total for slot, total, _ in slot_stats}
    row_count = max(1, sum(count for _, _, count in slot_stats) // len(codes))
    return [sums.get(slot, 0.0) / row_count for slot in range(layout.width)]


def detect_slot_drift(
    baseline_df: DataFrame,
    new_df: DataFrame,
    preprocessor: Preprocessor,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Test every feature slot for mean shift, which also detects changed category proportions."""
    spark = baseline_df.sparkSession
    means = run_concurrently(
        spark, [partial(slot_means, df, preprocessor) for df in (baseline_df, new_df)]
    )
    comparison_df = create_local_df(
        spark,
        (
            (slot.slot, slot.source_column, slot.category, baseline_mean, new_mean)
            for slot, baseline_mean, new_mean in zip(preprocessor.slots(), *means)
        ),
        "slot int, source_column string, category string, baseline_mean double, "
        "new_data_mean double",
    )
    has_shifted = mean_has_shifted(
        F.col("new_data_mean"), F.col("baseline_mean"), threshold, SHARE_DECIMALS
    )
    return comparison_df.withColumn("drift_detected", has_shifted)


def detect_probability_drift(
    baseline_df: DataFrame,
    new_df: DataFrame,
    model: Model,
    period: Column,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare the mean predicted probability for each period of `new_df` with the baseline mean."""
    scorable = is_scorable(model.preprocessor.roles)
    probability = model.probability()
    baseline_mean = (
        baseline_df.filter(scorable).agg(F.avg(probability)).first()[0] or 0.0
    )
    return (
        new_df.filter(scorable)
        .groupBy(period)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg(probability).alias("mean_probability"),
        )
        .withColumn("baseline_probability", F.lit(baseline_mean))
        .withColumn(
            "drift_detected",
            mean_has_shifted(
                F.col("mean_probability"), F.lit(baseline_mean), threshold
            ),
        )
    )
