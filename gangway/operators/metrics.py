"""Exact binary classification metrics for a score and a 0/1 label.

All metrics build on `count_labels_by_score`, which returns one row per distinct score. Tied scores
are therefore aggregated before any sort, and no score is rounded, binned or sampled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.operators.ordering import add_running_totals
from gangway.session import create_local_df

DECISION_THRESHOLD = 0.5
ROC_BINS = 1000
ROC_SCHEMA = "point_no int, false_positive_rate double, true_positive_rate double"


def count_labels_by_score(
    df: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`.

    If `weight_col` is given, it is used as a frequency weight for each row.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return df.groupBy(*by, F.col(score_col).alias("score")).agg(
        F.sum(F.when(F.col(label_col) == 1, weight).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col(label_col) == 0, weight).otherwise(0)).alias("negatives"),
    )


def compute_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `row_count`, `positives`, `negatives`, `auc` and `accuracy` per group.

    The AUC is the fraction of (positive, negative) pairs that are concordant (the positive scores
    higher), with ties counting half. It is null unless both classes are present.

    Pairs are never materialized. The counts are evenly range-partitioned, so a large group spans
    many tasks. Pairs within a partition are counted with a local running sum, and pairs across
    partitions with a running sum over one row per partition.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    correct = F.when(F.col("score") > DECISION_THRESHOLD, positives).otherwise(
        negatives
    )
    sorted_df = counts_df.repartitionByRange(*by, "score").sortWithinPartitions(
        *by, "score"
    )
    partition_id = F.spark_partition_id().alias("range_no")
    count_cols = positives, negatives, correct.alias("correct")
    partition_stats_df = _aggregate_range_partitions(
        sorted_df.select(*by, partition_id, *count_cols)
    )
    partition_counts = F.sort_array(
        F.collect_list(F.struct("range_no", "positives", "negatives"))
    )
    totals_df = partition_stats_df.groupBy(*by).agg(
        F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
        F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
        F.sum("correct").alias("correct"),
        (F.sum("won_inside") + _count_cross_partition_pairs(partition_counts)).alias(
            "won"
        ),
    )
    return totals_df.select(
        *by,
        (positives + negatives).alias("row_count"),
        "positives",
        "negatives",
        F.try_divide("won", positives.cast("double") * negatives).alias("auc"),
        F.try_divide("correct", positives + negatives).alias("accuracy"),
    )


def include_empty_groups(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a zero-count row per row of `groups_df`, so empty groups still appear in the metrics."""
    zero_counts = {"score": F.lit(0.0), "positives": F.lit(0), "negatives": F.lit(0)}
    return counts_df.unionByName(groups_df.withColumns(zero_counts))


def compute_roc_curve(counts_df: DataFrame, bins: int = ROC_BINS) -> DataFrame:
    """Return about `bins` exact ROC points from (0, 0) to (1, 1); empty if a class is missing.

    A point is kept each time the curve advances by another 1/bins of its length. A run of tied
    scores longer than half a bin keeps both endpoints, so the trapezoidal area stays within
    0.75/bins of the exact AUC, with at most 2 * bins + 2 points.
    """
    curve_df, totals = add_running_totals(
        counts_df,
        [F.desc("score")],
        {"false": F.col("negatives"), "true": F.col("positives")},
    )
    if not all(totals.values()):
        return create_local_df(counts_df.sparkSession, [], ROC_SCHEMA)

    def build_point(false_positives, true_positives):
        return F.struct(
            (false_positives / totals["false"]).alias("false_positive_rate"),
            (true_positives / totals["true"]).alias("true_positive_rate"),
        )

    def get_bin_position(column):
        return (
            F.col(column).false_positive_rate + F.col(column).true_positive_rate
        ) * (bins / 2)

    segments_df = curve_df.select(
        build_point(
            curve_df["false"] - curve_df.negatives,
            curve_df["true"] - curve_df.positives,
        ).alias("start"),
        build_point(curve_df["false"], curve_df["true"]).alias("end"),
    )
    start = get_bin_position("start")
    end = get_bin_position("end")
    enters_bin = F.floor(end) > F.floor(start)
    selected_points = F.array(
        F.when((start == 0) | (enters_bin & (end - start > 0.5)), F.col("start")),
        F.when(enters_bin, F.col("end")),
    )
    return (
        segments_df.filter(enters_bin | (start == 0))
        .select(F.explode(selected_points).alias("point"))
        .agg(F.sort_array(F.collect_set("point")).alias("points"))
        .select(F.posexplode("points").alias("point_no", "point"))
        .select("point_no", "point.*")
    )


def compute_confusion_counts(
    df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Compute the confusion matrix and accuracy when predicting 1 above each of 1%, 2%, ... 99%.

    Each row is bucketed by the highest threshold it exceeds, so the 99 results are sums over at
    most 100 bucket counts.
    """
    # Compare against the original probability, since multiplying by 100 may round either way.
    nearest_pct = F.rint(F.col(probability_col) * 100)
    bucket_pct = F.when(
        F.col(probability_col) > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    bucketed_df = df.select(
        F.least(F.greatest(bucket_pct, F.lit(0)), F.lit(99)).alias("pct"), label_col
    )
    histogram_df = count_labels_by_score(bucketed_df, "pct", label_col).agg(
        F.collect_list(F.struct("*")).alias("steps")
    )

    def sum_counts(field, predicted):
        buckets = F.filter(
            "steps", lambda x: (x.score >= F.col("threshold_pct")) == predicted
        )
        return F.aggregate(
            buckets, F.lit(0).cast("bigint"), lambda acc, x: acc + x[field]
        )

    correct = F.col("true_positives") + F.col("true_negatives")
    incorrect = F.col("false_positives") + F.col("false_negatives")
    return (
        histogram_df.select(
            "steps", F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_pct")
        )
        .select(
            "threshold_pct",
            sum_counts("positives", True).alias("true_positives"),
            sum_counts("negatives", True).alias("false_positives"),
            sum_counts("negatives", False).alias("true_negatives"),
            sum_counts("positives", False).alias("false_negatives"),
        )
        .withColumn("accuracy", F.try_divide(correct, correct + incorrect))
    )


def _aggregate_range_partitions(sorted_df: DataFrame) -> DataFrame:
    """Aggregate each sorted partition to one row per group, without a shuffle.

    `won_inside` counts the concordant pairs within the partition, with ties counting half. It is a
    double because pair counts overflow a bigint at a few billion rows.
    """
    key_cols = sorted_df.columns[:-3]
    count_cols = sorted_df.columns[-3:]
    aggregates = [*((name, "sum") for name in (*count_cols, "won")), ("below", "min")]

    def aggregate_by_key(table: pa.Table) -> pa.Table:
        grouped = table.group_by(key_cols, use_threads=False).aggregate(aggregates)
        return grouped.rename_columns(
            {f"{name}_{func}": name for name, func in aggregates}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_aggs, negatives_seen = [], 0.0
        for batch in batches:
            positives = batch["positives"].to_numpy()
            negatives = batch["negatives"].to_numpy()
            negatives_below = negatives_seen + np.cumsum(negatives) - negatives
            concordant = positives * (negatives_below + negatives / 2)
            extended = batch.append_column("below", negatives_below).append_column(
                "won", concordant
            )
            partial_aggs.append(aggregate_by_key(pa.table(extended)))
            negatives_seen += negatives.sum()
        if partial_aggs:
            groups = aggregate_by_key(pa.concat_tables(partial_aggs))
            # Each group's `below` includes negatives from earlier groups, so subtract those pairs.
            concordant = pc.subtract(
                groups["won"], pc.multiply(groups["below"], groups["positives"])
            )
            yield from groups.select([*key_cols, *count_cols]).append_column(
                "won_inside", concordant
            ).to_batches()

    return sorted_df.mapInArrow(
        aggregate_partition, sorted_df.withColumn("won_inside", F.lit(0.0)).schema
    )


def _count_cross_partition_pairs(partition_counts: Column) -> Column:
    """Count the pairs whose positive is in a later partition than the negative.

    `partition_counts` is a sorted array with one element per partition.
    """

    def build_accumulator(concordant, negatives_below):
        return F.struct(concordant.alias("won"), negatives_below.alias("below"))

    return F.aggregate(
        partition_counts,
        build_accumulator(F.lit(0.0), F.lit(0.0)),
        lambda acc, partition: build_accumulator(
            acc.won + partition.positives * acc.below, acc.below + partition.negatives
        ),
        lambda acc: acc.won,
    )
