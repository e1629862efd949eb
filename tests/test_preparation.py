"""Tests for train/test splits, cross-validation folds, data profiling and preprocessing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gangway.functions.splits import random_fold, random_split
from gangway.models.preprocessor import Preprocessor
from gangway.operators.categories import learn_modes
from gangway.operators.drift import Baseline, detect_drift_by_group
from gangway.operators.frequency_index import apply_label_index, rank_labels
from gangway.operators.splitting import assign_train_test_split, assign_folds
from gangway.plans import datasets, intake, intake_sql
from gangway.roles import Roles
from gangway.session import create_local_df
from tests.brute_force import filter_usable
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    read_table_rows,
)


def assert_proportions(values, expected):
    counts = Counter(values)
    assert counts.keys() == expected.keys()
    for value, proportion in expected.items():
        assert counts[value] / len(values) == pytest.approx(
            proportion, abs=2 / math.sqrt(len(values))
        )


def test_prepare_data_imputes_and_splits_all_valid_records(spark, data_dir, tmp_path):
    prepared = intake.prepare_data(spark, data_dir, str(tmp_path)).toArrow()
    assert_same_table(
        prepared.drop_columns("split"), run_sql(data_dir, intake_sql.FILLED_RECORDS)
    )
    rows = prepared.to_pylist()
    for labels in ({0}, {1}, {row["survived"] for row in rows}):
        splits = [row["split"] for row in rows if row["survived"] in labels]
        assert_proportions(splits, {"train": 0.8, "test": 0.2})

    test_df = spark.read.parquet(f"{tmp_path}/prepared/split=test")
    assert test_df.count() == sum(row["split"] == "test" for row in rows)
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert quarantined_count == run_sql(data_dir, intake_sql.MALFORMED_LINES).num_rows


def test_prepare_data_is_idempotent(spark, awkward_dir, tmp_path, request):
    first_run = collect_rows(intake.prepare_data(spark, awkward_dir, str(tmp_path)))
    request.getfixturevalue("many_partitions")
    assert_same_rows(
        collect_rows(intake.prepare_data(spark, awkward_dir, str(tmp_path))), first_run
    )


def create_people_df(spark, num_rows, partitions=3):
    """Create a skewed DataFrame: 10,000 duplicates of one record, then 20 of each other record."""
    df = spark.range(num_rows, numPartitions=partitions)
    return df.selectExpr("IF(id < 10000, NULL, id DIV 20) AS person", "'x' AS port")


def test_split_and_fold_proportions_hold_with_skewed_duplicates(spark, many_partitions):
    people_df = create_people_df(spark, 30_000)
    split_rows = (
        assign_train_test_split(people_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in split_rows) == Counter(people_df.collect())
    assert_proportions([row.split for row in split_rows], {"train": 0.8, "test": 0.2})
    assert len({row.task for row in split_rows if row.person is None}) > 1
    folds = [row.fold_no for row in assign_folds(people_df, key=()).collect()]
    assert_proportions(folds, dict.fromkeys(range(5), 0.2))


def test_split_is_independent_of_other_rows_and_partitioning(spark):
    small_rows = assign_train_test_split(create_people_df(spark, 11_000)).collect()
    large_df = assign_train_test_split(create_people_df(spark, 200_000, partitions=5))
    assert Counter(
        large_df.filter("person IS NULL OR person < 550").collect()
    ) == Counter(small_rows)
    assert Counter(
        assign_train_test_split(create_people_df(spark, 11_000), seed=1).collect()
    ) != Counter(small_rows)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_folds_are_balanced_within_labels_and_id_ranges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(datasets.assign_folds(spark, data_dir).collect())
    expected = filter_usable(read_table_rows(data_dir, "passengers"))
    assert [row[:2] for row in rows] == sorted(
        (row["passenger_id"], row["survived"]) for row in expected
    )
    rows_by_label = [[row for row in rows if row.survived == label] for label in (0, 1)]
    for subset in (rows, rows[: len(rows) // 2], *rows_by_label):
        assert_proportions(
            [row.fold_no for row in subset], dict.fromkeys(range(5), 0.2)
        )


def test_folds_depend_on_seed_but_not_on_split(spark):
    test_df = spark.range(20_000).filter(random_split(["id"]) == "test")
    fold_pairs = test_df.select(
        random_fold(["id"]), random_fold(["id"], seed=1)
    ).collect()
    assert_proportions(
        fold_pairs,
        {(fold_a, fold_b): 0.04 for fold_a in range(5) for fold_b in range(5)},
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_dataset = {
        name: read_table_rows(data_dir, name)
        for name in ("passengers", "new_passengers")
    }
    rows_by_dataset["both"] = (
        rows_by_dataset["passengers"] + rows_by_dataset["new_passengers"]
    )
    estimates = datasets.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == 18
    for dataset, feature, value_count, estimate in estimates:
        values = [
            row[feature] for row in rows_by_dataset[dataset] if row[feature] is not None
        ]
        assert value_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_exceeding_max_labels_raises_instead_of_truncating(spark, configured):
    low_limit_conf = configured({"spark.gangway.maxLabels": "50"})
    with low_limit_conf, pytest.raises(ValueError, match="more than 50 labels"):
        Preprocessor.fit(spark.range(51), Roles(categorical=("id",)))


def test_mode_ignores_nulls_and_breaks_ties_lexicographically(spark):
    rows = [
        (None, 10, None),
        (None, 9, None),
        (None, None, None),
        ("b", None, None),
        ("a", None, None),
    ]
    df = create_local_df(spark, rows, "port string, deck int, cabin string")
    assert learn_modes(df, df.columns) == {"port": "a", "deck": "10", "cabin": None}


def test_fitted_label_index_applies_to_new_data(spark, many_partitions):
    def create_tickets_df(values):
        return create_local_df(spark, enumerate(values), "id long, ticket string")

    labels_df = rank_labels(
        create_tickets_df(["hot"] * 60 + ["b", "a", "b", "c", None]), "ticket"
    )
    new_df = create_tickets_df(["c", "new", None, "a", "b", *["hot"] * 40])
    indexed_rows = sorted(
        apply_label_index(new_df, labels_df, "ticket", key="id").collect()
    )
    assert [row.ticket_index for row in indexed_rows] == [3, 4, 4, 2, 1, *[0] * 40]


@pytest.mark.parametrize(
    "before, after, drifted",
    [
        (100, 115, False),
        (100, 115.01, True),
        (100, 84, True),
        (0, 9, False),
        (-10, -20, False),
    ],
)
def test_detects_mean_drift_above_15_percent_of_positive_baseline(
    spark, before, after, drifted
):
    new_df = spark.range(1).select(F.lit(after).alias("x"))
    assert (
        detect_drift_by_group(new_df, Baseline({"x": float(before)}, {}))
        .first()
        .overall_drift
        is drifted
    )
