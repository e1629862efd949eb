"""Jobs that fit, tune and select classifiers on the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway import stages
from gangway.functions.row_checks import is_trainable
from gangway.models.evaluation import evaluate_classifiers, score_labelled_rows
from gangway.models.forests import RULE_SCHEMA, fit_tree_rules
from gangway.models.grids import (
    BOOSTED_TREES,
    DECISION_TREE,
    FAMILIES,
    FULL_GRIDS,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ParamGrids,
    Setting,
    expand_grids,
)
from gangway.models.logistic import fit_regularisation_path
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model, prediction
from gangway.models.search import (
    select_best_trial,
    group_trials_by_family,
    fit_model,
    fit_models,
    score_out_of_fold,
)
from gangway.models.training_set import TrainingSet
from gangway.plans.inputs import load_current_model
from gangway.roles import PASSENGER_ROLES
from gangway.session import create_local_df
from gangway.sources.model_store import load_model, save_model
from gangway.sources.run_log import Run
from gangway.sources.tables import read_table
from gangway.workspace import Workspace

_SQL_TYPES = {int: "int", float: "double", str: "string"}


def train_select_champion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate all 80 hyperparameter settings, then refit, save and register the best model.

    Returns each model family's best setting and score, with the champion flagged.
    """
    workspace = Workspace(spark, output_dir)
    search = _search(data_dir, FULL_GRIDS, workspace)
    stages.register(search, workspace)
    rows = []
    for family, trials in group_trials_by_family(search.trials).items():
        best_trial = select_best_trial(trials)
        trial_summary = (
            best_trial.avg_auc,
            best_trial.setting.to_json(),
            best_trial is search.champion,
        )
        rows.append((family, len(trials), search.train_rows, *trial_summary))
    return create_local_df(
        spark,
        rows,
        "model_family string, settings_tried int, train_rows bigint, avg_cv_auc double, "
        "best_params string, is_champion boolean",
    )


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fold scores for each logistic regression setting; refit and log the best."""
    return _tune_family(data_dir, LOGISTIC_REGRESSION, Workspace(spark, output_dir))


def tune_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fold scores for each decision tree setting; refit and log the best."""
    return _tune_family(data_dir, DECISION_TREE, Workspace(spark, output_dir))


def tune_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fold scores for each random forest setting; refit and log the best."""
    return _tune_family(data_dir, RANDOM_FOREST, Workspace(spark, output_dir))


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return fold scores for each boosted-tree setting; refit and log the best."""
    return _tune_family(data_dir, BOOSTED_TREES, Workspace(spark, output_dir))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression with an L2 penalty of 0.01 and return test-set predictions."""
    return _predict_test_set(spark, data_dir, LOGISTIC_REGRESSION)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest (50 trees, depth 5) and return test-set predictions."""
    return _predict_test_set(spark, data_dir, RANDOM_FOREST)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees (25 trees, depth 3, step size 0.1) and return test-set predictions."""
    return _predict_test_set(spark, data_dir, BOOSTED_TREES)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 tree and return its rules, with training row and survivor counts per node.

    The root is node 1. A row goes from node k to 2k if its feature at index `slot` is at most
    `threshold`, and otherwise to 2k + 1.
    """
    rules = fit_tree_rules(
        _build_training_set(spark, data_dir), Setting.of(DECISION_TREE)
    )
    return create_local_df(spark, rules, RULE_SCHEMA)


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularisation path: the converged coefficients for each penalty in the grid."""
    grid = FULL_GRIDS[LOGISTIC_REGRESSION]
    settings = expand_grids({LOGISTIC_REGRESSION: {**grid, "max_iter": [1000]}})
    solutions = fit_regularisation_path(_build_training_set(spark, data_dir), settings)
    return create_local_df(
        spark,
        (
            (
                setting.number,
                setting["penalty"],
                setting["l1_share"],
                model.intercept,
                model.weights,
                objective,
            )
            for setting, (model, objective) in zip(settings, solutions)
        ),
        "setting_no int, penalty double, l1_share double, intercept double, "
        "weights array<double>, objective double",
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training row with a preprocessor and logistic regression fitted on other folds."""
    passengers_df = read_table(spark, data_dir, "passengers")
    scored_df = score_out_of_fold(
        passengers_df, PASSENGER_ROLES, Setting.of(LOGISTIC_REGRESSION)
    )
    return scored_df.select("passenger_id", "fold_no", "probability")


def save_load_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a model of each family in turn, reusing the same folder.

    Returns test-set probabilities before and after, to verify that the round trip is lossless.
    """
    folder = Workspace(spark, output_dir).model
    comparisons = []
    for fitted_model in fit_models(
        _build_training_set(spark, data_dir), list(map(Setting.of, FAMILIES))
    ):
        save_model(spark, fitted_model, folder)
        loaded_model = load_model(spark, folder)
        comparisons.append(
            F.struct(
                F.lit(fitted_model.classifier.family).alias("model_family"),
                "passenger_id",
                F.lit(loaded_model.classifier.family).alias("loaded_family"),
                fitted_model.probability().alias("probability_before"),
                loaded_model.probability().alias("probability_after"),
            )
        )
    test_df = read_table(spark, data_dir, "holdout_passengers").filter(
        is_trainable(PASSENGER_ROLES)
    )
    return test_df.select(F.inline(F.array(*comparisons)))


def retrain_and_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain boosted trees and report whether they outperform the deployed model on the test set.

    The candidate is saved to its own folder but not deployed. Metrics for both models are logged.
    """
    workspace = Workspace(spark, output_dir)
    deployed = load_current_model(spark, data_dir)
    candidate = _fit_family(spark, data_dir, BOOSTED_TREES)
    save_model(spark, candidate, f"{workspace.folder}/candidate")
    test_df = read_table(spark, data_dir, "holdout_passengers")
    deployed_metrics, candidate_metrics = sorted(
        evaluate_classifiers(test_df, [deployed, candidate]).collect()
    )
    workspace.run_log.append(
        *(
            Run(
                name,
                metrics={"test_auc": metrics.auc, "test_accuracy": metrics.accuracy},
            )
            for name, metrics in (
                (f"version {deployed.version}", deployed_metrics),
                ("candidate", candidate_metrics),
            )
        )
    )
    metric_values = (
        deployed_metrics.auc,
        deployed_metrics.accuracy,
        candidate_metrics.auc,
        candidate_metrics.accuracy,
    )
    is_better = (
        candidate_metrics.auc is not None
        and candidate_metrics.auc > deployed_metrics.auc
    )
    return create_local_df(
        spark,
        [(deployed.version, deployed_metrics.row_count, *metric_values, is_better)],
        "current_version bigint, test_rows bigint, current_auc double, current_accuracy double, "
        "new_auc double, new_accuracy double, is_better boolean",
    )


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    passengers_df = read_table(spark, data_dir, "passengers")
    return TrainingSet(passengers_df, Preprocessor.fit(passengers_df, PASSENGER_ROLES))


def _fit_family(spark: SparkSession, data_dir: str, family: str) -> Model:
    return fit_model(
        read_table(spark, data_dir, "passengers"), PASSENGER_ROLES, Setting.of(family)
    )


def _predict_test_set(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    test_df = read_table(spark, data_dir, "holdout_passengers")
    return score_labelled_rows(test_df, _fit_family(spark, data_dir, family)).select(
        "passenger_id", "probability", prediction("probability").alias("prediction")
    )


def _search(
    data_dir: str, grids: ParamGrids, workspace: Workspace
) -> stages.SearchResult:
    passengers_df = read_table(workspace.spark, data_dir, "passengers")
    stages.preprocess(passengers_df, PASSENGER_ROLES, workspace)
    return stages.train(passengers_df, expand_grids(grids), workspace)


def _tune_family(data_dir: str, family: str, workspace: Workspace) -> DataFrame:
    search = _search(data_dir, {family: FULL_GRIDS[family]}, workspace)
    params = search.champion.setting.params
    params_ddl = ", ".join(
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in params.items()
    )
    return create_local_df(
        workspace.spark,
        (
            (trial.setting.number, *trial.setting.params.values())
            + (trial.fold_aucs, trial.avg_auc, trial is search.champion)
            for trial in search.trials
        ),
        f"setting_no int, {params_ddl}, fold_aucs array<double>, avg_auc double, is_best boolean",
    )
