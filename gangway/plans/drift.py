"""Jobs that detect drift in new records and requests relative to the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway import stages
from gangway.models.monitoring import detect_probability_drift, detect_slot_drift
from gangway.operators.categories import find_unseen_categories
from gangway.operators.drift import detect_drift_by_group
from gangway.operators.requests import get_distinct_valid_requests
from gangway.plans.inputs import (
    load_current_model,
    read_text_table,
    compute_training_baseline,
)
from gangway.roles import PASSENGER_ROLES
from gangway.sources.tables import read_table, stream_table
from gangway.streaming.drift import DailyDrift, DriftAlerts
from gangway.streaming.monitoring import UnknownCategories
from gangway.workspace import Workspace, resolve_output_folder

SPOT_CHECK_ROWS = 50
TEXT_COLUMNS = ("pclass", "sex", "embarked", "cabin", "ticket")
_DRIFT_COLUMNS = PASSENGER_ROLES.numeric + PASSENGER_ROLES.watched


def detect_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all new records for mean shift in age and fare, and for unseen ports.

    Writes the report as JSON and logs an alert if any of the three features drifted.
    """
    workspace = Workspace(spark, output_dir)
    return stages.check_drift(
        *_read_baseline_and_new(spark, data_dir), PASSENGER_ROLES, workspace
    )


def drift_spot_check(
    spark: SparkSession, data_dir: str, sample_rows: int = SPOT_CHECK_ROWS
) -> DataFrame:
    """Run a quick, deterministic drift check on the test rows with the lowest ids."""
    test_set = read_table(spark, data_dir, "holdout_passengers")
    sample = test_set.orderBy("passenger_id").limit(sample_rows)
    results = detect_drift_by_group(sample, compute_training_baseline(spark, data_dir))
    results = results.withColumn("row_count", F.col("row_count").cast("int"))
    return _rename_drift_columns(results, row_count="sample_rows")


def drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch of new records separately to identify which batches drifted."""
    records = read_table(spark, data_dir, "new_passengers")
    return _rename_drift_columns(
        detect_drift_by_group(
            records, compute_training_baseline(spark, data_dir), by=["batch_id"]
        )
    )


def drift_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each caller's valid, deduplicated requests for drift."""
    request_log = read_text_table(spark, data_dir, "score_requests")
    requests = get_distinct_valid_requests(request_log, ["caller_id", *_DRIFT_COLUMNS])
    results = detect_drift_by_group(
        requests, compute_training_baseline(spark, data_dir), by=["caller_id"]
    )
    return _rename_drift_columns(results, row_count="request_count")


def unseen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class, sex, port, cabin and ticket values in new records not seen in training."""
    return find_unseen_categories(
        *_read_baseline_and_new(spark, data_dir), TEXT_COLUMNS
    )


def feature_slot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mean-shift test on each slot of the deployed model's feature vector."""
    return detect_slot_drift(
        *_read_baseline_and_new(spark, data_dir),
        load_current_model(spark, data_dir).preprocessor
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check mean predicted survival probability per load date against the training baseline."""
    day = F.to_date("loaded_at").alias("load_day")
    return detect_probability_drift(
        *_read_baseline_and_new(spark, data_dir),
        load_current_model(spark, data_dir),
        day
    )


def drift_daily_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new records into a drift report per booking day, updated as late records arrive."""
    folder = resolve_output_folder(spark, output_dir, "daily-drift")
    day = F.to_date(F.coalesce("booked_at", "loaded_at"))
    job = DailyDrift(spark, folder, compute_training_baseline(spark, data_dir), day)
    job.catch_up(stream_table(spark, data_dir, "new_passengers"))
    return _rename_drift_columns(job.report.read(), day="booking_day")


def drift_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log and return the final drift result for each closed daily window.

    Each window accepts requests until the end of the next day, so the log's last two days are
    still open and have no result yet. Requests that arrive too late are quarantined in the job's
    output directory.
    """
    folder = resolve_output_folder(spark, output_dir, "drift-alerts")
    job = DriftAlerts(spark, folder, compute_training_baseline(spark, data_dir))
    job.catch_up(stream_table(spark, data_dir, "score_requests"))
    return _rename_drift_columns(
        job.alerts.read(), day="request_day", row_count="request_count"
    )


def unseen_categories_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the request log into a table of categories unknown to the deployed model."""
    folder = resolve_output_folder(spark, output_dir, "unknown-categories")
    job = UnknownCategories(
        spark, folder, load_current_model(spark, data_dir).preprocessor
    )
    job.catch_up(stream_table(spark, data_dir, "score_requests"))
    return job.categories.read()


def _read_baseline_and_new(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "passengers"), read_table(
        spark, data_dir, "new_passengers"
    )


def _rename_drift_columns(results: DataFrame, **renames: str) -> DataFrame:
    return results.withColumnsRenamed({"unseen_embarked": "unseen_ports", **renames})
