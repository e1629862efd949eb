"""Tests for the data that jobs write to their output directory in addition to the rows they return."""

import json

from gangway.plans import datasets, evaluation, features, intake, serving
from gangway.workspace import Workspace
from tests.brute_force import filter_usable
from tests.helpers import assert_same_rows, collect_rows, read_table_rows


def test_usable_training_rows_are_written_with_all_columns(
    spark, awkward_dir, tmp_path
):
    datasets.check_training_rows(spark, awkward_dir, str(tmp_path))
    stored_rows = collect_rows(spark.read.parquet(f"{tmp_path}/usable_rows"))
    assert_same_rows(
        stored_rows, filter_usable(read_table_rows(awkward_dir, "passengers"))
    )


def test_invalid_requests_are_quarantined_with_their_bodies(
    spark, awkward_dir, tmp_path
):
    parsed_rows = intake.validate_requests(spark, awkward_dir, str(tmp_path)).collect()
    body_by_id = {
        row["request_id"]: row["body"]
        for row in read_table_rows(awkward_dir, "score_requests")
    }
    expected = [
        (row.request_id, body_by_id[row.request_id])
        for row in parsed_rows
        if not row.is_valid
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/requests/table=quarantine")
    assert expected and sorted(
        stored_df.select("request_id", "body").collect()
    ) == sorted(expected)


def test_split_partitions_contain_full_rows(spark, awkward_dir, tmp_path):
    splits_df = datasets.split_by_key(spark, awkward_dir, str(tmp_path))
    split_by_id = dict(splits_df.select("passenger_id", "split").collect())
    passengers = read_table_rows(awkward_dir, "passengers")
    for split in ("train", "test"):
        stored_df = spark.read.parquet(f"{tmp_path}/splits/split={split}").drop(
            "split_bucket"
        )
        expected = [
            row for row in passengers if split_by_id[row["passenger_id"]] == split
        ]
        assert_same_rows(collect_rows(stored_df), expected)


def test_high_cardinality_label_index_is_saved(spark, awkward_dir, tmp_path):
    features.index_many_valued_column(spark, awkward_dir, str(tmp_path))
    tickets = [row["ticket"] for row in read_table_rows(awkward_dir, "passengers")]
    ranked_tickets = sorted(
        set(tickets) - {None}, key=lambda ticket: (-tickets.count(ticket), ticket)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/ticket_labels").select(
        "label_index", "label"
    )
    assert sorted(stored_df.collect()) == list(enumerate(ranked_tickets))


def test_rescoring_overwrites_predictions(spark, small_dir, awkward_dir, tmp_path):
    for data_dir in (small_dir, awkward_dir):
        serving.score_batch(spark, data_dir, str(tmp_path))
    stored_rows = spark.read.parquet(f"{tmp_path}/batch_predictions").collect()
    records = read_table_rows(awkward_dir, "new_passengers")
    assert sorted(row.record_id for row in stored_rows) == sorted(
        row["record_id"] for row in records
    )


def test_evaluation_metrics_are_logged_and_written_to_json(
    spark, awkward_dir, tmp_path
):
    (row,) = collect_rows(
        evaluation.evaluate_champion(spark, awkward_dir, str(tmp_path))
    )
    metrics = {name: row[name] for name in ("final_test_auc", "final_test_accuracy")}
    (event,) = Workspace(spark, str(tmp_path)).run_log.events().collect()
    assert (event.run_status, event.metrics) == ("FINISHED", metrics)
    assert json.loads((tmp_path / "scores.json").read_text()) == metrics
