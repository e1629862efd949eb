"""Tests for the model training and selection jobs, evaluated on held-out data."""

import json
from itertools import product

import numpy as np
import pytest

from gangway.models.grids import FAMILIES, FULL_GRIDS
from gangway.plans import evaluation_sql, tracking, training
from gangway.sources.model_store import load_model
from gangway.workspace import Workspace
from tests import brute_force
from tests.brute_force import (
    min_expected_auc,
    get_labels,
    filter_usable,
    build_feature_vectors,
)
from tests.helpers import collect_rows, run_sql, read_table_rows

TUNING_JOBS = (
    training.tune_logistic_regression,
    training.tune_decision_tree,
    training.tune_random_forest,
    training.tune_boosted_trees,
)


def load_train_and_test(data_dir):
    return [
        filter_usable(read_table_rows(data_dir, name))
        for name in ("passengers", "holdout_passengers")
    ]


def compute_holdout_auc(predictions, test, column="probability"):
    probability_by_id = {row["passenger_id"]: row[column] for row in predictions}
    assert len(predictions) == len(test)
    assert all(0 <= value <= 1 for value in probability_by_id.values())
    return brute_force.auc(
        [probability_by_id[row["passenger_id"]] for row in test], get_labels(test)
    )


@pytest.mark.parametrize(
    "job", [training.fit_random_forest, training.fit_boosted_trees]
)
@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_ensembles_meet_min_auc_on_test_set(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    train, test = load_train_and_test(data_dir)
    predictions = collect_rows(job(spark, data_dir))
    assert compute_holdout_auc(predictions, test) >= min_expected_auc(train, test)
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in predictions)


def test_tree_rule_counts_match_rows_per_node(spark, data_dir):
    passengers = read_table_rows(data_dir, "passengers")
    train = filter_usable(passengers)
    x = build_feature_vectors(passengers, train)
    y = get_labels(train)
    node_ids = np.ones(len(y), int)
    leaf_rate = np.full(len(y), np.nan)
    for rule in collect_rows(training.fit_decision_tree(spark, data_dir)):
        mask = node_ids == rule["node_id"]
        assert (rule["row_count"], rule["survivor_count"]) == (
            mask.sum(),
            y[mask].sum(),
        )
        if rule["slot"] is None:
            leaf_rate[mask] = y[mask].mean()
        else:
            node_ids[mask] = 2 * rule["node_id"] + (
                x[mask, rule["slot"]] > rule["threshold"]
            )
    assert node_ids.max() < 2**6
    assert not np.isnan(leaf_rate).any()
    assert brute_force.auc(leaf_rate, y) >= min_expected_auc(train, train)


@pytest.mark.parametrize("family, job", list(zip(FAMILIES, TUNING_JOBS)), ids=FAMILIES)
def test_tuning_reports_all_settings_and_saves_best_model(
    spark, awkward_dir, tmp_path, family, job
):
    rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    grid = FULL_GRIDS[family]
    assert [tuple(row[name] for name in grid) for row in rows] == list(
        product(*grid.values())
    )
    assert [row["setting_no"] for row in rows] == list(range(len(rows)))
    assert all(
        row["avg_auc"] == pytest.approx(sum(row["fold_aucs"]) / 5) for row in rows
    )

    (best,) = (row for row in rows if row["is_best"])
    train, _ = load_train_and_test(awkward_dir)
    assert best == max(rows, key=lambda row: row["avg_auc"])
    assert best["avg_auc"] >= min_expected_auc(train, train)
    if "penalty" in grid:
        assert rows[-1]["fold_aucs"] == [0.5] * 5

    workspace = Workspace(spark, str(tmp_path))
    assert load_model(spark, workspace.model).classifier.family == family
    (event,) = workspace.run_log.events().filter("parent_run_id IS NOT NULL").collect()
    assert event.metrics == {"avg_cv_auc": best["avg_auc"]}
    assert json.loads(event.params) == {name: best[name] for name in grid}


def test_full_search_registers_champion(spark, small_dir, tmp_path):
    rows = collect_rows(training.train_select_champion(spark, small_dir, str(tmp_path)))
    train, _ = load_train_and_test(small_dir)
    assert [
        (row["model_family"], row["settings_tried"], row["train_rows"]) for row in rows
    ] == [
        (family, count, len(train)) for family, count in zip(FAMILIES, (24, 24, 24, 8))
    ]
    assert all(row["avg_cv_auc"] >= min_expected_auc(train, train) for row in rows)
    (champion,) = (row for row in rows if row["is_champion"])
    assert champion == max(rows, key=lambda row: row["avg_cv_auc"])

    workspace = Workspace(spark, str(tmp_path))
    registered = workspace.registry.load()
    assert (registered.version, registered.classifier.family) == (
        1,
        champion["model_family"],
    )
    (logged_champion,) = collect_rows(
        tracking.champion_per_search(spark, workspace.run_log.folder)
    )
    assert logged_champion["best_params"] == champion["best_params"]
    assert logged_champion["families_compared"] == 4


def test_save_and_load_preserves_predictions_for_all_families(spark, awkward_dir):
    rows = collect_rows(training.save_load_classifiers(spark, awkward_dir))
    train, test = load_train_and_test(awkward_dir)
    assert all(row["loaded_family"] == row["model_family"] for row in rows)
    assert all(row["probability_before"] == row["probability_after"] for row in rows)
    for family in FAMILIES:
        family_rows = [row for row in rows if row["model_family"] == family]
        assert compute_holdout_auc(
            family_rows, test, "probability_after"
        ) >= min_expected_auc(train, test)


def test_retraining_compares_candidate_with_deployed_model(spark, data_dir, tmp_path):
    (row,) = collect_rows(training.retrain_and_compare(spark, data_dir, str(tmp_path)))
    (deployed,) = run_sql(data_dir, evaluation_sql.CHAMPION_METRICS).to_pylist()
    assert row["current_version"] == deployed["model_version"]
    assert row["test_rows"] == deployed["test_rows"]
    assert row["current_auc"] == pytest.approx(deployed["final_test_auc"])
    assert row["current_accuracy"] == pytest.approx(deployed["final_test_accuracy"])
    assert row["new_auc"] >= min_expected_auc(*load_train_and_test(data_dir))
    assert row["is_better"] == (row["new_auc"] > row["current_auc"])

    assert load_model(spark, f"{tmp_path}/candidate").classifier.family == "GBT"
    events = Workspace(spark, str(tmp_path)).run_log.events().collect()
    assert {event.metrics["test_auc"] for event in events} == {
        row["current_auc"],
        row["new_auc"],
    }
