"""Pipeline stages from raw records to an evaluated, registered model. Each can run separately."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from gangway.functions.splits import FOLDS, SEED, TRAIN_PERCENT
from gangway.models.bins import MAX_BINS
from gangway.models.evaluation import evaluate_classifier
from gangway.models.grids import Setting
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.models.search import (
    Trial,
    select_best_trial,
    group_trials_by_family,
    select_model,
)
from gangway.models.training_set import TrainingSet
from gangway.operators.categories import fill_nulls_with_modes, learn_modes
from gangway.operators.csv_records import get_malformed_records, get_valid_records
from gangway.operators.drift import (
    DRIFT_THRESHOLD,
    Baseline,
    drift_report,
    publish_drift_report,
)
from gangway.operators.splitting import assign_train_test_split
from gangway.roles import Roles
from gangway.session import run_concurrently
from gangway.sources.files import temporary_folder, write_json
from gangway.sources.model_store import (
    load_preprocessor,
    save_classifier,
    save_preprocessor,
)
from gangway.sources.run_log import Run, RunCancelled, utc_now
from gangway.sources.tables import replace_table
from gangway.workspace import Workspace


class SearchResult(NamedTuple):
    """The result of a model search: all trials, the best trial, and its refitted model."""

    search_id: int
    train_rows: int
    trials: list[Trial]
    champion: Trial
    model: Model


def prepare(
    validated_df: DataFrame,
    roles: Roles,
    workspace: Workspace,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Quarantine malformed CSV records; impute, split, save and return the valid ones.

    Modes are computed before the train/test split. Parsing is expensive, so the parsed records are
    staged as Parquet once, which lets the mode computation read only the columns it needs.
    """
    with temporary_folder(workspace.spark, "records") as staging_folder:
        staged_df = replace_table(validated_df, f"{staging_folder}/checked")
        valid_df = get_valid_records(staged_df)
        tasks = [
            partial(learn_modes, valid_df, roles.mode_filled),
            partial(
                replace_table, get_malformed_records(staged_df), workspace.quarantine
            ),
        ]
        modes, _ = run_concurrently(workspace.spark, tasks)
        write_json(workspace.spark, workspace.modes_file, modes)
        split_df = assign_train_test_split(valid_df, train_percent, seed)
        return replace_table(
            fill_nulls_with_modes(split_df, modes),
            workspace.prepared,
            partition_by=["split"],
        )


def preprocess(train_df: DataFrame, roles: Roles, workspace: Workspace) -> None:
    """Fit the preprocessor and save it for downstream stages."""
    save_preprocessor(
        workspace.spark, Preprocessor.fit(train_df, roles), workspace.model
    )


def train(
    train_df: DataFrame,
    settings: Sequence[Setting],
    workspace: Workspace,
    num_folds: int = FOLDS,
    seed: int = SEED,
    max_bins: int = MAX_BINS,
    should_stop: Callable[[], bool] = lambda: False,
) -> SearchResult:
    """Cross-validate the settings using the saved preprocessor; refit and save the best model.

    The search is logged as a run with one child run per model family, along with all fold scores.
    `should_stop` is checked before fitting and again before any results are saved. If it returns
    True, `RunCancelled` is raised and the run is logged as KILLED.
    """

    def raise_if_cancelled() -> None:
        if should_stop():
            raise RunCancelled

    spark = workspace.spark
    run_log = workspace.run_log
    preprocessor = load_preprocessor(spark, workspace.model)
    with run_log.track("model search") as run:
        training_set = TrainingSet(train_df, preprocessor, num_folds, seed, max_bins)
        row_count = training_set.rows.count()
        raise_if_cancelled()
        trials, model = select_model(training_set, settings)
        raise_if_cancelled()
        run_log.append_trials(run.run_id, trials)
        run_log.append(
            *(
                _build_family_run(run, select_best_trial(family_trials))
                for family_trials in group_trials_by_family(trials).values()
            )
        )

        best_trial = select_best_trial(trials)
        save_classifier(spark, model.classifier, workspace.model)
        run.params = best_trial.setting.to_json()
        run.metrics["best_overall_cv_auc"] = best_trial.avg_auc
        run.tags["best_model_type"] = best_trial.setting.family
    return SearchResult(run.run_id, row_count, trials, best_trial, model)


def register(search_result: SearchResult, workspace: Workspace) -> None:
    """Register a search's champion model as the next version and write its JSON summary."""
    setting = search_result.champion.setting
    cv_auc = search_result.champion.avg_auc
    workspace.registry.register(
        search_result.model, search_result.search_id, cv_auc, utc_now()
    )
    summary = {
        "search_id": search_result.search_id,
        "model_family": setting.family,
        "params": setting.params,
        "best_overall_cv_auc": cv_auc,
    }
    write_json(workspace.spark, workspace.champion_file, summary)


def evaluate(test_df: DataFrame, model: Model, workspace: Workspace) -> Row:
    """Evaluate a model on the test set; write AUC and accuracy to the scores file and run log."""
    metrics = evaluate_classifier(test_df, model).first()
    scores = {"final_test_auc": metrics.auc, "final_test_accuracy": metrics.accuracy}
    write_json(workspace.spark, workspace.scores_file, scores)
    tags = {"model_family": model.classifier.family}
    workspace.run_log.append(Run("evaluation", metrics=scores, tags=tags))
    return metrics


def check_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    roles: Roles,
    workspace: Workspace,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Write and return a drift report comparing current data to a baseline, alerting on drift."""
    report_df = drift_report(current_df, Baseline.learn(baseline_df, roles), threshold)
    return publish_drift_report(report_df, workspace.drift_report)


def _build_family_run(parent_run: Run, best_trial: Trial) -> Run:
    name = f"tune {best_trial.setting.family}"
    return Run(
        name,
        parent_run.run_id,
        best_trial.setting.to_json(),
        {"avg_cv_auc": best_trial.avg_auc},
    )
