"""End-to-end tests for the five-stage workflow, including which stages rerun on later runs."""

import inspect
import json
import math

import pytest

from gangway import stages
from gangway.models import bins
from gangway.models.grids import DECISION_TREE, FAMILIES, Setting
from gangway.plans import end_to_end, intake_sql
from gangway.sources.run_log import RunCancelled
from gangway.workflow import STAGE_NAMES, WorkflowConfig
from gangway.workspace import Workspace
from tests import brute_force
from tests.helpers import SIMPLE_ROLES, collect_rows, run_sql, make_simple_table


def test_all_stages_from_raw_files(spark, data_dir, tmp_path):
    """Run with each family's default hyperparameters; the full grids are tested separately."""
    config = WorkflowConfig(grids={family: {} for family in FAMILIES})
    (summary,) = collect_rows(
        end_to_end.run_all_stages(spark, data_dir, str(tmp_path), config)
    )
    records = run_sql(data_dir, intake_sql.FILLED_RECORDS).to_pylist()
    ports = [row["embarked"] for row in records]
    labelled = brute_force.filter_usable(records)

    assert (
        summary["record_count"]
        == summary["train_rows"] + summary["test_rows"]
        == len(records)
    )
    assert summary["embarked_mode"] == max(ports, key=ports.count)
    assert summary["champion_family"] in FAMILIES
    baseline_auc = brute_force.min_expected_auc(labelled, labelled) + 2 / math.sqrt(
        len(labelled)
    )
    min_auc = baseline_auc - 2 / math.sqrt(summary["test_rows"])
    assert min(summary["best_overall_cv_auc"], summary["final_test_auc"]) >= min_auc
    scores = json.loads((tmp_path / "scores.json").read_text())
    assert scores == {
        name: summary[name] for name in ("final_test_auc", "final_test_accuracy")
    }

    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    mtimes_before = get_mtimes()
    assert collect_rows(
        end_to_end.run_all_stages(spark, data_dir, str(tmp_path), config)
    ) == [summary]
    assert get_mtimes() == mtimes_before


def test_resumes_cancelled_run(spark, awkward_dir, tmp_path):
    rows = end_to_end.resume_after_stop(spark, awkward_dir, str(tmp_path)).collect()
    expected_outcomes = [
        "ran ran stopped not_reached not_reached",
        "skipped skipped ran ran ran",
        "skipped skipped skipped skipped skipped",
        "skipped skipped ran ran skipped",
    ]
    record_count = run_sql(awkward_dir, intake_sql.WELL_FORMED_RECORDS).num_rows
    assert rows == [
        (attempt, stage, outcome, record_count)
        for attempt, line in enumerate(expected_outcomes, start=1)
        for stage, outcome in zip(STAGE_NAMES, line.split())
    ]
    assert spark.read.parquet(f"{tmp_path}/registry").count() == 2
    assert (
        json.loads((tmp_path / "champion.json").read_text())["params"]["penalty"] == 0.1
    )
    searches_df = (
        Workspace(spark, str(tmp_path))
        .run_log.events()
        .filter("run_name = 'model search'")
    )
    terminal_events = (
        searches_df.filter("run_status != 'RUNNING'").orderBy("event_at").collect()
    )
    assert [event.run_status for event in terminal_events] == [
        "KILLED",
        "FINISHED",
        "FINISHED",
    ]


def test_search_cancelled_after_fitting_saves_no_results(spark, tmp_path):
    df = make_simple_table(spark, 200)
    workspace = Workspace(spark, str(tmp_path))
    stop_signals = [True, False]
    stages.preprocess(df, SIMPLE_ROLES, workspace)
    with pytest.raises(RunCancelled):
        stages.train(
            df, [Setting.of(DECISION_TREE)], workspace, should_stop=stop_signals.pop
        )
    assert not stop_signals
    assert not [
        *tmp_path.glob("model/classifier"),
        *tmp_path.glob("run_log/fold_scores*"),
    ]


def test_new_release_reruns_stage_and_its_dependents(spark, awkward_dir):
    expected_runs = [
        STAGE_NAMES,
        STAGE_NAMES[4:],
        *(STAGE_NAMES[i:4] for i in (3, 2, 1)),
        STAGE_NAMES,
        (),
    ]
    record_count = run_sql(awkward_dir, intake_sql.WELL_FORMED_RECORDS).num_rows
    assert end_to_end.rerun_after_code_change(spark, awkward_dir).collect() == [
        (
            attempt,
            stage,
            "ran" if stage in executed else "skipped",
            record_count,
            versions,
        )
        for attempt, (executed, versions) in enumerate(
            zip(expected_runs, [1, 1, 1, 2, 3, 4, 4]), start=1
        )
        for stage in STAGE_NAMES
    ]


def test_module_edit_changes_code_version_of_affected_stages_only(monkeypatch):
    config = WorkflowConfig()
    get_source = inspect.getsource
    before = {stage: config.code_version(stage) for stage in STAGE_NAMES}
    monkeypatch.setattr(
        inspect, "getsource", lambda obj: get_source(obj) + "#" * (obj is bins)
    )
    changed = [
        stage for stage in STAGE_NAMES if config.code_version(stage) != before[stage]
    ]
    assert changed == ["train"]


@pytest.mark.parametrize(
    "config, complaint",
    [
        ({"folds": 1}, "two folds"),
        ({"train_percent": 100}, "train_percent"),
        ({"max_bins": 257}, "between 2 and 256"),
        ({"releases": {"deploy": "2"}}, "no stage deploy"),
        ({"grids": {}}, "no setting"),
        ({"grids": {"Bayes": {}}}, "unknown family"),
        ({"grids": {"GBT": {"depth": [3]}}}, "no parameter depth"),
        ({"grids": {"DecisionTree": {"impurity": ["variance"]}}}, "gini or entropy"),
        ({"grids": {"RandomForest": {"max_depth": [0]}}}, "at least 1"),
    ],
)
def test_invalid_config_is_rejected_on_load(config, complaint):
    with pytest.raises(ValueError, match=complaint):
        WorkflowConfig.from_json(json.dumps(config))
