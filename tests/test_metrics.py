"""Tests for AUC, ROC curves and running totals with many partitions and many tied scores."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gangway.operators.metrics import (
    compute_confusion_counts,
    compute_metrics,
    compute_roc_curve,
    count_labels_by_score,
)
from gangway.operators.ordering import add_row_numbers
from gangway.plans import evaluation, evaluation_sql
from gangway.session import create_local_df
from tests import brute_force
from tests.helpers import run_sql


@pytest.fixture(scope="module")
def scored():
    """Return scores and labels, with about a third of the rows tied on one score."""
    rng = random.Random(2)
    scores = [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(6000)]
    return np.array(scores), np.array([int(rng.random() < score) for score in scores])


def make_scores_df(spark, scores, labels):
    return create_local_df(
        spark, zip(scores, labels), "score double, label int"
    ).repartition(3)


def assert_is_roc_curve(curve_df, scores, labels, bins=1000):
    point_indices, *rates = (
        np.array(column) for column in zip(*sorted(curve_df.collect()))
    )
    points = list(zip(*rates))
    exact_points = {
        tuple((scores[labels == label] >= threshold).mean() for label in (0, 1))
        for threshold in [*np.unique(scores), np.inf]
    }
    assert point_indices.tolist() == list(range(len(points)))
    assert points == sorted(set(points) & exact_points)
    assert (points[0], points[-1]) == ((0, 0), (1, 1))
    assert len(points) <= 2 * bins + 2
    area = (np.diff(rates[0]) * (rates[1][1:] + rates[1][:-1]) / 2).sum()
    assert area == pytest.approx(brute_force.auc(scores, labels), abs=0.75 / bins)


def test_auc_matches_pairwise_reference_and_mllib(spark, scored, many_partitions):
    scores_df, (scores, labels) = make_scores_df(spark, *scored), scored
    metrics = compute_metrics(
        count_labels_by_score(scores_df, "score", "label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert metrics.auc == pytest.approx(brute_force.auc(scores, labels), abs=1e-12)
    assert metrics.auc == pytest.approx(evaluator.evaluate(scores_df), abs=1e-12)
    assert metrics.accuracy == ((scores > 0.5) == labels).mean()


def test_auc_pair_count_does_not_overflow_bigint(spark):
    large_count = 10**12
    label_counts = [
        (0.1, large_count, 3 * large_count),
        (0.9, 3 * large_count, large_count),
    ]
    metrics_df = compute_metrics(
        create_local_df(
            spark, label_counts, "score double, positives long, negatives long"
        )
    )
    assert metrics_df.first().auc == pytest.approx(0.75)


def test_single_class_yields_null_auc_and_empty_roc_curve(spark):
    counts_df = count_labels_by_score(
        make_scores_df(spark, [0.2, 0.7], [1, 1]), "score", "label"
    )
    assert compute_metrics(counts_df).first() == (2, 2, 0, None, 0.5)
    assert compute_roc_curve(counts_df).isEmpty()


@pytest.mark.parametrize("bins", [20, 1000])
def test_binned_roc_curve_is_bounded_subset_of_exact_points(
    spark, scored, many_partitions, bins
):
    counts_df = count_labels_by_score(make_scores_df(spark, *scored), "score", "label")
    assert_is_roc_curve(compute_roc_curve(counts_df, bins), *scored, bins)


def test_deployed_model_roc_curve_matches_reference(spark, data_dir):
    expected = run_sql(data_dir, evaluation_sql.SCORED_TEST_ROWS)
    scores, labels = (expected[name].to_numpy() for name in ("probability", "survived"))
    assert_is_roc_curve(evaluation.roc_curve_binned(spark, data_dir), scores, labels)


def test_confusion_counts_at_threshold_boundaries(spark):
    thresholds = np.arange(101) / 100
    scores = np.concatenate(
        [thresholds, np.nextafter(thresholds, 2), np.nextafter(thresholds, -1)]
    )
    rows = compute_confusion_counts(
        make_scores_df(spark, scores, [1] * len(scores)), "score", "label"
    ).collect()
    assert [(row.threshold_pct, row.true_positives) for row in sorted(rows)] == [
        (percent, (scores > percent / 100).sum()) for percent in range(1, 100)
    ]


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = add_row_numbers(
        spark.range(5000, numPartitions=4), [F.desc("id")], "place"
    )
    assert sorted(numbered_df.collect()) == [
        (value, 4999 - value) for value in range(5000)
    ]
