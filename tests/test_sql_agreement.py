"""Tests that every job with an exactly specified result matches its reference SQL query."""

import pytest

from gangway.plans import (
    datasets,
    datasets_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from tests.helpers import assert_same_table, run_sql

SQL_BY_JOB = {
    intake.infer_manifest_schema: intake_sql.INFERRED_TYPES,
    intake.quarantine_manifest_lines: intake_sql.MALFORMED_LINES,
    intake.ingest_manifest_stream: intake_sql.WELL_FORMED_RECORDS,
    intake.validate_requests: intake_sql.TYPED_REQUESTS,
    intake.request_field_errors: intake_sql.REQUEST_FIELD_ERRORS,
    datasets.check_training_rows: datasets_sql.TRAINING_VALIDATION_ERRORS,
    datasets.split_by_key: datasets_sql.KEY_SPLIT,
    datasets.category_counts: datasets_sql.CATEGORY_COUNTS,
    datasets.describe_numeric: datasets_sql.NUMERIC_SUMMARY,
    datasets.column_auc: datasets_sql.COLUMN_AUC,
    features.fit_preprocessor: features_sql.FITTED_SLOTS,
    features.fill_category_modes: features_sql.MODE_FILLED_RECORDS,
    features.impute_means: features_sql.IMPUTED_NUMBERS,
    features.family_features: features_sql.FAMILY_FEATURES,
    features.encode_categories: features_sql.ENCODED_CATEGORIES,
    features.index_many_valued_column: features_sql.TICKET_INDICES,
    features.assemble_training_features: features_sql.TRAINING_VECTORS,
    features.apply_saved_preprocessor: features_sql.NEW_RECORD_VECTORS,
    features.encode_table_by_roles: features_sql.ORDER_VECTORS,
    evaluation.evaluate_champion: evaluation_sql.CHAMPION_METRICS,
    evaluation.confusion_by_threshold: evaluation_sql.CONFUSION_COUNTS,
    evaluation.evaluate_by_segment: evaluation_sql.SEGMENT_METRICS,
    evaluation.compare_model_versions: evaluation_sql.VERSION_METRICS,
    serving.export_models_for_spark: serving_sql.PREDICTIONS_BY_VERSION,
    serving.score_batch: serving_sql.RECORD_PREDICTIONS,
    serving.prediction_changes: serving_sql.CHANGED_PREDICTIONS,
    serving.replay_requests: serving_sql.AUDITED_REPLIES,
    serving.serve_requests_stream: serving_sql.REPLIES,
    serving.upsert_predictions_stream: serving_sql.LATEST_PREDICTIONS,
    serving.request_outcomes_stream: serving_sql.HOURLY_OUTCOMES,
    drift.detect_drift: drift_sql.DRIFT_REPORT,
    drift.drift_spot_check: drift_sql.SPOT_CHECK,
    drift.drift_by_batch: drift_sql.DRIFT_BY_BATCH,
    drift.drift_by_caller: drift_sql.DRIFT_BY_CALLER,
    drift.unseen_values: drift_sql.UNSEEN_VALUES,
    drift.feature_slot_drift: drift_sql.SLOT_DRIFT,
    drift.prediction_drift: drift_sql.PROBABILITY_DRIFT,
    drift.drift_daily_stream: drift_sql.DRIFT_BY_DAY,
    drift.drift_alerts_stream: drift_sql.DRIFT_BY_CLOSED_DAY,
    drift.unseen_categories_stream: drift_sql.UNKNOWN_CATEGORIES,
    tracking.cv_setting_scores: tracking_sql.SETTING_SCORES,
    tracking.champion_per_search: tracking_sql.SEARCH_CHAMPIONS,
    tracking.register_champions: tracking_sql.MERGED_REGISTRY,
    tracking.run_status_upsert_stream: tracking_sql.RUN_STATES,
}

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_sql_jobs
def test_matches_sql_on_passenger_tables(spark, small_dir, job):
    expected = run_sql(small_dir, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    assert_same_table(job(spark, small_dir).toArrow(), expected)


@parametrize_sql_jobs
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, many_partitions, job):
    expected = run_sql(awkward_dir, SQL_BY_JOB[job])
    assert expected.num_rows > 0
    assert_same_table(job(spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [drift.detect_drift, drift.drift_by_caller, drift.drift_daily_stream],
    ids=lambda job: job.__name__,
)
def test_matches_sql_when_ports_exceed_max_listed_values(
    spark, awkward_dir, many_partitions, monkeypatch, job
):
    monkeypatch.setattr("gangway.operators.drift.MAX_LISTED_VALUES", 2)
    assert_same_table(
        job(spark, awkward_dir).toArrow(), run_sql(awkward_dir, SQL_BY_JOB[job])
    )


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_table(
        job(spark, empty_dir).toArrow(), run_sql(empty_dir, SQL_BY_JOB[job])
    )
