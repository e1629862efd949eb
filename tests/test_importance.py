"""Tests that permutation importance matches a NumPy reference implementation."""

import numpy as np
import pytest

from gangway.models.classifier import Classifier
from gangway.models.evaluation import permutation_importance
from gangway.models.grids import LOGISTIC_REGRESSION
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.plans import evaluation, evaluation_sql
from tests import brute_force
from tests.helpers import SIMPLE_ROLES, collect_rows, run_sql, make_simple_table


def make_linear_model(*weights):
    preprocessor = Preprocessor(SIMPLE_ROLES, {"kind": ["0", "1", "2"]}, {"x": 0.0})
    return Model(preprocessor, Classifier(LOGISTIC_REGRESSION, 0.0, weights))


def test_permuted_auc_matches_numpy_permutations(spark, many_partitions):
    df = make_simple_table(spark, 1500)
    kind, x, y = (df.toArrow()[name].to_numpy() for name in ("kind", "x", "y"))
    permute = np.random.default_rng(0).permutation
    scorers = {
        "kind": lambda: permute(kind) + 0.11 * x,
        "x": lambda: kind + 0.11 * permute(x),
    }

    model = make_linear_model(0.0, 1.0, 2.0, 0.11)
    actual = collect_rows(permutation_importance(df, model, ["kind", "x"]))
    for row in actual:
        aucs = [brute_force.auc(scorers[row["feature"]](), y) for _ in range(50)]
        assert row["baseline_auc"] == pytest.approx(brute_force.auc(kind + 0.11 * x, y))
        assert row["shuffled_auc"] == pytest.approx(np.mean(aucs), abs=4 * np.std(aucs))
    assert (
        collect_rows(permutation_importance(df.repartition(5), model, ["kind", "x"]))
        == actual
    )


def test_unused_feature_has_zero_importance(spark):
    model = make_linear_model(0.0, 0.0, 0.0, 0.1)
    kind, x = permutation_importance(
        make_simple_table(spark, 500), model, ["kind", "x"]
    ).collect()
    assert kind.importance == 0 < x.importance


def test_importance_covers_all_deployed_model_features(spark, data_dir):
    (metrics,) = run_sql(data_dir, evaluation_sql.CHAMPION_METRICS).to_pylist()
    rows = evaluation.feature_importance(spark, data_dir).collect()
    assert {row.feature for row in rows} == set(
        "pclass sex age sibsp parch fare embarked".split()
    )
    for row in rows:
        assert row.test_rows == metrics["test_rows"]
        assert row.baseline_auc == pytest.approx(metrics["final_test_auc"])
        assert row.importance == row.baseline_auc - row.shuffled_auc


def test_importance_is_null_for_empty_test_set(spark, empty_dir):
    rows = evaluation.feature_importance(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, None, None, None)] * 7
