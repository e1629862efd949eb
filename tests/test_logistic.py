"""Tests that logistic regression converges to the same minimum as reference gradient descent."""

import numpy as np
import pyarrow as pa
import pytest

from gangway.models import logistic
from gangway.models.grids import LOGISTIC_REGRESSION, expand_grids
from gangway.models.layout import FeatureLayout
from gangway.models.preprocessor import Preprocessor
from gangway.models.search import cross_validate, fit_models
from gangway.models.training_set import TrainingSet
from gangway.plans import datasets, training
from gangway.roles import PASSENGER_ROLES
from gangway.sources.tables import read_table
from tests import brute_force
from tests.brute_force import get_labels, sigmoid, filter_usable, build_feature_vectors
from tests.helpers import SIMPLE_ROLES, collect_rows, make_simple_table, read_table_rows


def index_by_passenger_id(df) -> dict[int, dict]:
    return {row["passenger_id"]: row for row in collect_rows(df)}


def test_ridge_probabilities_match_reference(spark, data_dir):
    passengers = read_table_rows(data_dir, "passengers")
    train = filter_usable(passengers)
    test = filter_usable(read_table_rows(data_dir, "holdout_passengers"))
    intercept, weights = brute_force.fit_logistic_regression(
        build_feature_vectors(passengers, train), get_labels(train)
    )
    expected = sigmoid(intercept + build_feature_vectors(passengers, test) @ weights)

    predictions = index_by_passenger_id(
        training.fit_logistic_regression(spark, data_dir)
    )
    assert len(predictions) == len(test)
    actual = [predictions[row["passenger_id"]]["probability"] for row in test]
    assert actual == pytest.approx(expected, rel=1e-4)
    assert all(
        row["prediction"] == (row["probability"] > 0.5) for row in predictions.values()
    )


def test_penalty_path_converges_for_each_setting(spark, awkward_dir):
    passengers = read_table_rows(awkward_dir, "passengers")
    x = build_feature_vectors(passengers, filter_usable(passengers))
    y = get_labels(filter_usable(passengers))
    penalty_path = collect_rows(training.logistic_penalty_path(spark, awkward_dir))

    assert [(row["penalty"], row["l1_share"]) for row in penalty_path] == [
        (penalty, l1_ratio)
        for penalty in (0.001, 0.01, 0.1, 1)
        for l1_ratio in (0, 0.5, 1)
    ]
    for setting_no, row in enumerate(penalty_path):
        penalty = row["penalty"], row["l1_share"]
        min_objective = brute_force.objective(
            x, y, *brute_force.fit_logistic_regression(x, y, *penalty), *penalty
        )
        actual_objective = brute_force.objective(
            x, y, row["intercept"], np.array(row["weights"]), *penalty
        )
        assert row["setting_no"] == setting_no
        assert row["objective"] == pytest.approx(actual_objective, rel=1e-7)
        assert actual_objective == pytest.approx(min_objective, rel=1e-5)
    assert not any(penalty_path[-1]["weights"])


@pytest.mark.parametrize("kinds", [3, 300])
def test_single_fit_matches_grid_fit(spark, kinds):
    df = make_simple_table(spark, 4000, kinds)
    training_set = TrainingSet(df, Preprocessor.fit(df, SIMPLE_ROLES))
    grid = {"penalty": [0.001, 0.1], "l1_share": [0.5], "max_iter": [3, 50]}
    settings = expand_grids({LOGISTIC_REGRESSION: grid})
    grid_weights = [
        model.classifier.weights for model in fit_models(training_set, settings)
    ]
    assert grid_weights[0] != grid_weights[1]
    for setting, weights in zip(settings[:2], grid_weights):
        (single_model,) = fit_models(training_set, [setting])
        assert single_model.classifier.weights == pytest.approx(weights, abs=1e-9)


def test_gradient_pass_reads_blocks_instead_of_rows(spark, monkeypatch):
    original_fn = logistic._losses_and_gradients
    block_counts = []

    def record_block_count(blocks_df, *args):
        block_counts.append(blocks_df.count())
        return original_fn(blocks_df, *args)

    monkeypatch.setattr(logistic, "_losses_and_gradients", record_block_count)
    num_rows = 5000 * spark.sparkContext.defaultParallelism
    df = make_simple_table(spark, num_rows, 3)
    training_set = TrainingSet(df, Preprocessor.fit(df, SIMPLE_ROLES))
    fit_models(training_set, expand_grids({LOGISTIC_REGRESSION: {"max_iter": [1]}}))
    assert 0 < max(block_counts) <= num_rows / 100


@pytest.mark.parametrize(
    "layout",
    [FeatureLayout((3, 300, 0), 2), FeatureLayout((), 1), FeatureLayout((40,), 0)],
)
def test_loss_and_gradient_are_summed_over_all_training_rows(spark, layout):
    rng = np.random.default_rng(0)
    num_rows = 12_000
    folds = [0, 1, None]
    fold_no, y = rng.integers(2, size=(2, num_rows))
    indices = [rng.integers(count + 1, size=num_rows) for count in layout.label_counts]
    numeric_features = rng.normal(size=(layout.number_count, num_rows))
    table = pa.table(
        [fold_no, 1.0 * y, *indices, *numeric_features],
        ["fold", "y", *layout.code_names],
    )
    blocks_df = logistic._pack_blocks(spark.createDataFrame(table).coalesce(1), layout)
    candidate_weights = rng.normal(size=(3, layout.width + 1)) * [[0], [1], [1000]]
    actual = logistic._losses_and_gradients(blocks_df, layout, folds, candidate_weights)

    one_hot = (
        codes[:, None] == np.arange(count)
        for codes, count in zip(indices, layout.label_counts)
    )
    x = np.column_stack([np.ones(num_rows), *one_hot, *numeric_features])
    for fold, weights, sums in zip(folds, candidate_weights, actual):
        log_odds = x @ weights
        train_mask = fold_no != fold
        loss = np.logaddexp(0, log_odds) - y * log_odds
        error = np.exp(-np.logaddexp(0, -log_odds)) - y
        assert sums == pytest.approx(
            np.append(loss @ train_mask, error * train_mask @ x), 1e-10, 1e-9
        )


def test_cross_validation_aucs_match_reference(spark, small_dir, many_partitions):
    df = read_table(spark, small_dir, "passengers")
    passengers = read_table_rows(small_dir, "passengers")
    settings = expand_grids(
        {LOGISTIC_REGRESSION: {"penalty": [0.01, 0.1], "l1_share": [0.0, 0.5]}}
    )
    trials = cross_validate(
        TrainingSet(df, Preprocessor.fit(df, PASSENGER_ROLES)), settings
    )

    fold_assignments = index_by_passenger_id(datasets.assign_folds(spark, small_dir))
    fold_no = np.array(
        [
            fold_assignments[row["passenger_id"]]["fold_no"]
            for row in filter_usable(passengers)
        ]
    )
    x = build_feature_vectors(passengers, filter_usable(passengers))
    y = get_labels(filter_usable(passengers))
    for setting, fold_aucs in trials:
        for fold, actual in enumerate(fold_aucs):
            held_out = fold_no == fold
            penalty = (setting["penalty"], setting["l1_share"])
            _, weights = brute_force.fit_logistic_regression(
                x[~held_out], y[~held_out], *penalty
            )
            scores = (x[held_out] * weights).sum(1)
            assert actual == pytest.approx(
                brute_force.auc(scores, y[held_out]), abs=5e-4
            )


def test_out_of_fold_scores_have_no_data_leakage(spark, data_dir):
    rows = filter_usable(read_table_rows(data_dir, "passengers"))
    predictions = index_by_passenger_id(training.out_of_fold_scores(spark, data_dir))
    assert len(predictions) == len(rows)
    for fold in range(5):
        held_out = [
            row for row in rows if predictions[row["passenger_id"]]["fold_no"] == fold
        ]
        train = [
            row for row in rows if predictions[row["passenger_id"]]["fold_no"] != fold
        ]
        intercept, weights = brute_force.fit_logistic_regression(
            build_feature_vectors(train, train), get_labels(train)
        )
        actual = [predictions[row["passenger_id"]]["probability"] for row in held_out]
        assert actual == pytest.approx(
            sigmoid(intercept + build_feature_vectors(train, held_out) @ weights),
            rel=1e-3,
        )
