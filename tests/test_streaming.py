"""Tests for streaming jobs under restarts, crashes, late data and out-of-order arrival.

The requests built by these tests are synthetic.
"""

import json
import random
import shutil
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gangway.operators.drift import Baseline
from gangway.plans import (
    drift,
    drift_sql,
    intake_sql,
    serving,
    serving_sql,
    tracking,
    tracking_sql,
)
from gangway.plans.inputs import saved_models
from gangway.roles import PASSENGER_ROLES
from gangway.session import create_local_df
from gangway.sources.csv_files import MANIFEST_SCHEMA, stream_csv_files
from gangway.sources.tables import SCHEMAS, stream_parquet
from gangway.streaming.drift import DriftAlerts
from gangway.streaming.ingest import CsvIngest
from gangway.streaming.serving import RequestServer
from tests import brute_force
from tests.helpers import assert_same_table, run_sql, read_table_rows

ORDER_INDEPENDENT_JOBS = [
    (serving.serve_requests_stream, "score_requests", serving_sql.REPLIES),
    (serving.request_outcomes_stream, "score_requests", serving_sql.HOURLY_OUTCOMES),
    (
        serving.upsert_predictions_stream,
        "new_passengers",
        serving_sql.LATEST_PREDICTIONS,
    ),
    (drift.drift_daily_stream, "new_passengers", drift_sql.DRIFT_BY_DAY),
    (drift.unseen_categories_stream, "score_requests", drift_sql.UNKNOWN_CATEGORIES),
    (tracking.run_status_upsert_stream, "run_events", tracking_sql.RUN_STATES),
]


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def make_request_row(request_id, sent_day, received_day=None, **overrides):
    fields = {"Pclass": 1, "Sex": "male", "Age": 30, "SibSp": 0, "Parch": 0, "Fare": 10}
    body = json.dumps({**fields, "Embarked": "Aby", **overrides})
    timestamps = (
        datetime(2025, 3, day, 12) for day in (sent_day, received_day or sent_day)
    )
    return request_id, 1, *timestamps, body


@pytest.mark.parametrize(
    "job, table, sql",
    ORDER_INDEPENDENT_JOBS,
    ids=[job.__name__ for job, _, _ in ORDER_INDEPENDENT_JOBS],
)
def test_results_are_unaffected_by_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job, table, sql
):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir()
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))

    pq.write_table(rows.take(shuffled_indices[0::3]), table_dir / "b (1).parquet")
    pq.write_table(rows.take(shuffled_indices[1::3]), table_dir / "c.parquet")
    job(spark, str(input_dir), str(output_dir))
    delete_last_commit(output_dir)
    pq.write_table(rows.take(shuffled_indices[2::3]), table_dir / "a.parquet")

    assert_same_table(
        job(spark, str(input_dir), str(output_dir)).toArrow(), run_sql(awkward_dir, sql)
    )
    assert len(list(output_dir.glob("checkpoint/commits/[0-9]"))) == 2


def test_partitioned_source_preserves_partition_column(spark, awkward_dir, tmp_path):
    events_df = spark.read.parquet(f"{awkward_dir}/run_events.parquet")
    events_df.write.partitionBy("run_status").parquet(f"{tmp_path}/run_events.parquet")
    states_df = tracking.run_status_upsert_stream(spark, str(tmp_path))
    assert_same_table(
        states_df.toArrow(), run_sql(awkward_dir, tracking_sql.RUN_STATES)
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for file_index in range(3):
        record = f"{file_index},1,3,,male,,0,0,,,,"
        (input_dir / f"{file_index}.csv").write_text(
            "\n".join([MANIFEST_SCHEMA.header, record, record, "cut,off"])
        )
        job = CsvIngest(spark, str(output_dir), MANIFEST_SCHEMA)
        job.catch_up(stream_csv_files(spark, str(input_dir), MANIFEST_SCHEMA))
        if file_index == 1:
            delete_last_commit(output_dir)
    assert sorted(row.passenger_id for row in job.records().collect()) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert [row.line_text for row in job.quarantine().collect()] == ["cut,off"] * 3


def test_rejects_file_names_that_would_cause_duplicate_rows(spark, tmp_path):
    (tmp_path / "delivery [1]").write_text(MANIFEST_SCHEMA.header)
    with pytest.raises(ValueError, match=r"rename .*delivery \[1\]"):
        stream_csv_files(spark, str(tmp_path), MANIFEST_SCHEMA)
    with pytest.raises(ValueError, match=r"rename .*delivery \[1\]"):
        stream_parquet(spark, str(tmp_path), SCHEMAS["new_passengers"])


def test_restart_with_newer_model_scores_only_new_requests(
    spark, awkward_dir, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    schema = SCHEMAS["score_requests"]
    for model, request_ids in zip(
        saved_models(spark, awkward_dir, newest=2)[::-1], ([1, 2], [2, 3])
    ):
        requests_df = create_local_df(
            spark,
            [make_request_row(request_id, 1) for request_id in request_ids],
            schema,
        )
        requests_df.write.mode("append").parquet(input_dir)
        server = RequestServer(spark, str(tmp_path), model)
        server.catch_up(stream_parquet(spark, input_dir, schema))
    replies_df = server.replies().select("request_id", "model_version")
    assert sorted(replies_df.collect()) == [(1, 8), (2, 8), (3, 13)]


def test_stream_has_one_source_and_configured_state_partitions(
    spark, awkward_dir, tmp_path, configured
):
    with configured({"spark.sql.shuffle.partitions": "11"}):
        serving.serve_requests_stream(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/sources/[0-9]*"))) == 1
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 11


def test_restart_does_not_retrain_model(spark, awkward_dir, tmp_path):
    serving.train_then_serve_stream(spark, awkward_dir, str(tmp_path))
    model_files = set(tmp_path.glob("model/*/*"))
    serving.train_then_serve_stream(spark, awkward_dir, str(tmp_path))
    assert model_files and set(tmp_path.glob("model/*/*")) == model_files


def test_newly_trained_model_predictions_correlate_with_survival_rates(spark, data_dir):
    parsed_rows = run_sql(data_dir, intake_sql.TYPED_REQUESTS).to_pylist()
    segment_by_id = {
        row["request_id"]: (row["sex"], row["pclass"])
        for row in parsed_rows
        if row["is_valid"]
    }
    survival_rates = brute_force.group_survival_rates(
        brute_force.filter_usable(read_table_rows(data_dir, "passengers"))
    )
    replies = serving.train_then_serve_stream(spark, data_dir).collect()

    assert sorted(row.request_id for row in replies) == sorted(segment_by_id)
    for row in replies:
        assert row[2:] == (
            (1, "Survived") if row.probability > 0.5 else (0, "Not Survived")
        )
    matched_replies = [
        row for row in replies if segment_by_id[row.request_id] in survival_rates
    ]
    predicted_vs_observed = [
        (row.probability, survival_rates[segment_by_id[row.request_id]])
        for row in matched_replies
    ]
    assert np.corrcoef(np.transpose(predicted_vs_observed))[0, 1] > 0.6


@pytest.mark.parametrize("idle_batches", ["true", "false"])
def test_daily_window_is_evaluated_once_and_late_requests_are_stored_separately(
    spark, tmp_path, configured, idle_batches
):
    """With no-data micro-batches disabled, a daily window closes one batch later, as on a busy stream."""
    baseline_df = create_local_df(
        spark, [(30.0, 10.0, "Aby")], "age double, fare double, embarked string"
    )
    batches = [
        [
            make_request_row(1, 1),
            make_request_row(1, 1),
            make_request_row(2, 1, 2, Fare=20),
            make_request_row(3, 28, 2),
            make_request_row(4, 3),
        ],
        [
            make_request_row(5, 1, 2, Embarked="Zed"),
            make_request_row(6, 1, 3),
            make_request_row(7, 2, Age="old"),
        ],
        [
            make_request_row(8, 1),
            make_request_row(3, 28, 2),
            make_request_row(9, 2, 3),
            make_request_row(10, 9),
        ],
        [make_request_row(11, 9)],
    ]
    input_dir = f"{tmp_path}/inbox"
    schema = SCHEMAS["score_requests"]
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.streaming.noDataMicroBatches.enabled": idle_batches,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    }
    job = DriftAlerts(
        spark, str(tmp_path), Baseline.learn(baseline_df, PASSENGER_ROLES)
    )
    with configured(spark_conf):
        for batch_index, rows in enumerate(batches):
            create_local_df(spark, rows, schema).write.mode("append").parquet(input_dir)
            query = job.start(stream_parquet(spark, input_dir, schema))
            query.awaitTermination()
            if batch_index == 1:
                delete_last_commit(tmp_path)

    alerts_df = job.alerts.read().select(
        "day", "row_count", "unseen_embarked", "overall_drift"
    )
    expected_first_day = (2, []) if idle_batches == "true" else (3, ["Zed"])
    assert sorted(alerts_df.collect()) == [
        (date(2025, 3, 1), *expected_first_day, True),
        (date(2025, 3, 2), 2, [], False),
        (date(2025, 3, 3), 1, [], False),
    ]
    late_request_ids = sorted(row.request_id for row in job.late_requests().collect())
    assert late_request_ids == ([5, 6, 8] if idle_batches == "true" else [6, 8])
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 2]
