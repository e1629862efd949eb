"""Tests for the CLI on a synthetic customer churn dataset unrelated to the passenger schema."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gangway.cli import main, get_builtin_jobs

CONFIG = {
    "csv_schema": None,
    "roles": {
        "key": ["id"],
        "label": "churned",
        "categorical": ["plan"],
        "numeric": ["months"],
        "mode_filled": ["plan"],
        "watched": ["plan"],
        "class_names": ["Stays", "Leaves"],
    },
    "grids": {"DecisionTree": {"max_depth": [1, 2]}},
    "folds": 3,
}
REQUEST_FIELDS_JSON = json.dumps({"Plan": "string", "Months": "double"})


def write_customers(path, ids):
    rng = random.Random(ids.start)
    lines = ["Id,Plan,Months,Churned"]
    for customer_id in ids:
        plan = rng.choice(["basic", "plus", "plus", ""])
        months = rng.randrange(24)
        lines.append(
            f"{customer_id},{plan},{months},{int(plan == 'basic' and months < 12)}"
        )
    path.write_text("\n".join(lines))


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a directory with raw files, a config file and the workspace of a completed run."""
    base_dir = tmp_path_factory.mktemp("customers")
    (base_dir / "raw").mkdir()
    (base_dir / "config.json").write_text(json.dumps(CONFIG))
    write_customers(base_dir / "raw" / "first.csv", range(400))
    main(
        [
            "run",
            f"{base_dir}/raw",
            f"{base_dir}/work",
            "--config",
            f"{base_dir}/config.json",
        ]
    )
    return base_dir


@pytest.fixture
def gangway(capsys):
    def run_cli(*args):
        capsys.readouterr()
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_run_learns_churn_rule(home):
    scores = json.loads((home / "work" / "scores.json").read_text())
    assert scores == {"final_test_auc": 1.0, "final_test_accuracy": 1.0}
    assert (
        json.loads((home / "work" / "champion.json").read_text())["params"]["max_depth"]
        == 2
    )


def test_run_executes_only_stale_stages(home, gangway):
    def run_pipeline(*extra_args):
        stdout = gangway(
            "run",
            home / "raw",
            home / "work",
            "--config",
            home / "config.json",
            *extra_args,
        )
        return [
            stage for stage, status in json.loads(stdout).items() if status == "ran"
        ]

    assert run_pipeline() == []
    (home / "work" / "scores.json").write_text("{")
    assert run_pipeline() == ["evaluate"]
    write_customers(home / "raw" / "second.csv", range(400, 500))
    assert run_pipeline("--stage", "prepare_data") == ["prepare_data"]
    assert run_pipeline() == ["preprocess", "train", "evaluate", "detect_drift"]


def test_predict_returns_prediction_or_validation_errors(home, gangway):
    stdout = gangway(
        "predict",
        home / "work",
        '{"Plan": "basic", "Months": 3}',
        "--fields",
        REQUEST_FIELDS_JSON,
    )
    assert json.loads(stdout) == {
        "probability": 1.0,
        "prediction": 1,
        "prediction_label": "Leaves",
    }
    with pytest.raises(SystemExit, match='"Plan": "wrong_type", "Months": "missing"'):
        gangway(
            "predict", home / "work", '{"Plan": 1}', "--fields", REQUEST_FIELDS_JSON
        )


def test_batch_scoring_and_drift_detection(home, gangway, tmp_path, caplog):
    input_path = tmp_path / "records.parquet"
    pq.write_table(
        pa.table({"plan": ["basic", "plus", "trial"], "months": [2, 11, 20]}),
        input_path,
    )
    gangway("score", home / "work", input_path, tmp_path, "--version", 1)
    predictions = pq.read_table(tmp_path / "predictions")
    assert predictions["prediction_label"].to_pylist() == ["Leaves", "Stays", "Stays"]

    assert "[trial]" in gangway("drift", home / "work", input_path, tmp_path)
    assert "Drift alert for plan;" in caplog.text


def test_serve_processes_available_requests_once(spark, home, gangway, tmp_path):
    (tmp_path / "inbox").mkdir()
    requests = pa.table(
        {"request_id": [1, 2], "body": ['{"Months": 3, "Plan": "basic"}', "{"]}
    )
    for name in ("first", "resent"):
        pq.write_table(requests, tmp_path / "inbox" / f"{name}.parquet")
        gangway(
            "serve",
            home / "work",
            tmp_path / "inbox",
            tmp_path / "out",
            "--fields",
            REQUEST_FIELDS_JSON,
        )
    replies_df = spark.read.parquet(f"{tmp_path}/out/replies")
    actual = replies_df.select(
        "request_id", "prediction_label", "rejected_body"
    ).collect()
    assert sorted(actual) == [(1, "Leaves", None), (2, None, "{")]


def test_lists_and_runs_builtin_jobs(spark, awkward_dir, gangway, tmp_path):
    assert "family_features" in gangway("jobs")
    assert "family_size" in gangway(
        "job", "family_features", awkward_dir, "--output-dir", tmp_path
    )
    assert pq.read_table(tmp_path / "family_features").num_rows == 300


def test_missing_inputs_exit_with_error_message(spark, gangway, tmp_path):
    with pytest.raises(SystemExit, match="no model is registered"):
        gangway("predict", tmp_path, "{}")
    with pytest.raises(SystemExit, match="Path does not exist"):
        gangway("run", tmp_path / "absent", tmp_path / "work")


def test_every_builtin_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in get_builtin_jobs() if f"| `{name}` |" not in jobs_doc
    ] == []
