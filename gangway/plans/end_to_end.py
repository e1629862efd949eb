"""End-to-end pipeline jobs, from raw manifest files to an evaluated model."""

import operator
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gangway.models.grids import LOGISTIC_REGRESSION
from gangway.session import create_local_df
from gangway.sources.csv_files import restore_csv_files
from gangway.sources.files import fingerprint, read_json, write_json
from gangway.sources.tables import read_table, table_path
from gangway.workflow import STAGE_NAMES, Workflow, WorkflowConfig
from gangway.workspace import Workspace


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: WorkflowConfig | None = None,
) -> DataFrame:
    """Prepare, preprocess, search, evaluate and check drift; return a one-row summary.

    Rerunning with the same output directory executes only the stale stages.
    """
    workspace = Workspace(spark, output_dir)
    Workflow(_restore_raw_files(data_dir, workspace), workspace, config).run()

    train_rows, test_rows = (
        workspace.read_split(split).count() for split in ("train", "test")
    )
    champion = read_json(spark, workspace.champion_file)
    scores = read_json(spark, workspace.scores_file)
    report = spark.read.schema("overall_drift boolean").json(workspace.drift_report)
    summary = {
        "record_count bigint": train_rows + test_rows,
        "embarked_mode string": read_json(spark, workspace.modes_file)["embarked"],
        "train_rows bigint": train_rows,
        "test_rows bigint": test_rows,
        "champion_family string": champion["model_family"],
        "best_overall_cv_auc double": champion["best_overall_cv_auc"],
        "final_test_auc double": scores["final_test_auc"],
        "final_test_accuracy double": scores["final_test_accuracy"],
        "overall_drift boolean": report.first().overall_drift,
    }
    return create_local_df(spark, [summary.values()], ", ".join(summary))


def resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery and return stage outcomes for four attempts in one new workspace.

    The first attempt is interrupted during `train`, before any search results are saved. The
    second completes the run, the third is a no-op, and the fourth changes the regularization
    penalty.
    """
    attempts = [
        (_build_drill_config(), "train"),
        (_build_drill_config(), None),
        (_build_drill_config(), None),
        (_build_drill_config(0.1), None),
    ]
    return _run_attempts(attempts, data_dir, Workspace(spark, output_dir)).drop(
        "registered_versions"
    )


def rerun_after_code_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate releases and report which stages rerun as each stage's code version changes.

    The first of seven attempts runs every stage. The next five each bump one stage's version, in
    reverse stage order, and the seventh is a no-op.
    """
    released_stages = [
        STAGE_NAMES[::-1][:count] for count in range(len(STAGE_NAMES) + 2)
    ]
    attempts = [
        (_build_drill_config(releases=dict.fromkeys(stages, "2")), None)
        for stages in released_stages
    ]
    return _run_attempts(attempts, data_dir, Workspace(spark, output_dir))


def _build_drill_config(penalty: float = 0.01, **settings) -> WorkflowConfig:
    grid = {"penalty": [penalty], "l1_share": [0.0], "max_iter": [50]}
    return WorkflowConfig(grids={LOGISTIC_REGRESSION: grid}, **settings)


def _run_attempts(
    attempts: Sequence[tuple[WorkflowConfig, str | None]],
    data_dir: str,
    workspace: Workspace,
) -> DataFrame:
    """Run the workflow for each `(config, stop_stage)` pair, interrupting `stop_stage` if set."""
    spark = workspace.spark
    raw_dir = _restore_raw_files(data_dir, workspace)
    rows = []
    for attempt_no, (config, stop_stage) in enumerate(attempts, start=1):
        outcomes = Workflow(
            raw_dir, workspace, config, partial(operator.eq, stop_stage)
        ).run()
        counts = (
            spark.read.parquet(workspace.prepared).count(),
            workspace.registry.read().count(),
        )
        rows += [
            (attempt_no, stage, outcome, *counts) for stage, outcome in outcomes.items()
        ]
    return create_local_df(
        spark,
        rows,
        "attempt int, stage string, outcome string, prepared_rows bigint, "
        "registered_versions bigint",
    )


def _restore_raw_files(data_dir: str, workspace: Workspace) -> str:
    """Restore the archived manifest lines as CSV files and return their directory.

    Skips the restore if neither the archive nor the restored files have changed.
    """
    spark = workspace.spark
    raw_dir = f"{workspace.folder}/raw"
    archive_path = table_path(data_dir, "manifest_lines")
    state_file = f"{workspace.folder}/stages/raw.json"

    def compute_fingerprints():
        return [fingerprint(spark, path) for path in (archive_path, raw_dir)]

    saved_fingerprints = read_json(spark, state_file)
    if saved_fingerprints is None or saved_fingerprints != compute_fingerprints():
        restore_csv_files(read_table(spark, data_dir, "manifest_lines"), raw_dir)
        write_json(spark, state_file, compute_fingerprints())
    return raw_dir
