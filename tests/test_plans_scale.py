"""Query plan checks for scalability problems that small test datasets would not expose."""

import re

import pytest
from pyspark.sql import functions as F

from gangway.operators.frequency_index import apply_label_index, rank_labels
from gangway.operators.splitting import assign_train_test_split
from gangway.plans import (
    datasets,
    drift,
    evaluation,
    features,
    intake,
    serving,
    tracking,
    training,
)
from gangway.streaming.runtime import deduplicate_stream

ROW_WISE_JOBS = [
    datasets.assign_folds,
    features.fill_category_modes,
    features.impute_means,
    features.family_features,
    features.encode_categories,
    features.assemble_training_features,
    features.apply_saved_preprocessor,
    features.encode_table_by_roles,
    serving.prediction_changes,
]
REQUEST_JOBS = [
    intake.request_field_errors,
    serving.replay_requests,
    drift.drift_by_caller,
]
AGGREGATING_JOBS = [
    intake.infer_manifest_schema,
    datasets.category_counts,
    datasets.describe_numeric,
    datasets.column_auc,
    evaluation.confusion_by_threshold,
    evaluation.evaluate_by_segment,
    evaluation.compare_model_versions,
    drift.drift_by_batch,
    drift.unseen_values,
    drift.prediction_drift,
    tracking.champion_per_search,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def executed_plan(capsys, configured):
    def get_executed_plan(df) -> str:
        with configured({"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@parametrize_jobs(ROW_WISE_JOBS)
def test_encoding_and_scoring_do_not_shuffle(spark, small_dir, executed_plan, job):
    plan = executed_plan(job(spark, small_dir))
    assert "FileScan" in plan
    assert not re.search("Exchange|BatchEvalPython|full_name", plan)


@parametrize_jobs(AGGREGATING_JOBS + REQUEST_JOBS)
def test_each_table_is_scanned_once_with_column_pruning(
    spark, small_dir, executed_plan, job
):
    plan = executed_plan(job(spark, small_dir))
    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|full_name", plan
    )


def test_score_ranges_are_aggregated_without_extra_shuffle(
    spark, small_dir, executed_plan
):
    exchanges = re.findall(
        "Exchange .*", executed_plan(datasets.column_auc(spark, small_dir))
    )
    assert len(exchanges) == 3
    assert not any("range_no" in exchange for exchange in exchanges)


def test_linear_models_are_scored_without_python_udfs(spark, small_dir, executed_plan):
    assert not re.search(
        "Python|Arrow", executed_plan(training.out_of_fold_scores(spark, small_dir))
    )


def test_train_test_split_scans_and_shuffles_input_once(spark, executed_plan):
    plan = executed_plan(
        assign_train_test_split(
            spark.range(15_000).selectExpr("greatest(id, 5000) AS x")
        )
    )
    assert (plan.count("Range ("), plan.count("ReusedExchange")) == (1, 1)


@parametrize_jobs(REQUEST_JOBS)
def test_filters_do_not_reparse_request_body(spark, small_dir, executed_plan, job):
    assert executed_plan(job(spark, small_dir)).count("split(regexp_replace(") == 1


@pytest.mark.parametrize("hot_value", ["'charter'", "NULL"])
def test_skewed_join_key_is_spread_across_tasks(
    spark, many_partitions, configured, hot_value
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_value}, string(id)) AS code"
    )
    with configured({"spark.sql.shuffle.partitions": "40"}):
        indexed_df = apply_label_index(
            skewed_df, rank_labels(skewed_df, "code"), "code", key="id"
        )
        partition_counts_df = indexed_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("code_index") >= 0)
        )
        assert max(count for _, count in partition_counts_df.collect()) < 60_000 / 8


def test_partial_deduplication_runs_before_shuffle(spark, executed_plan):
    plan = executed_plan(
        deduplicate_stream(spark.range(100).selectExpr("id % 3 AS key"), "key")
    )
    assert plan.index("Exchange") < plan.index("MapInArrow")
