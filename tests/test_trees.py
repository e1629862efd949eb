"""Tests that trees trained on aggregated cells match trees trained on individual rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gangway.functions.draws import mix64, sample_poisson
from gangway.models import cells
from gangway.models.bins import fit_bin_edges
from gangway.models.forests import TreeSpec, grow_trees
from gangway.models.grids import (
    BOOSTED_TREES,
    DECISION_TREE,
    FAMILIES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Setting,
)
from gangway.models.histograms import SampleSpec
from gangway.models.preprocessor import Preprocessor
from gangway.models.search import fit_model, fit_models
from gangway.models.training_set import TrainingSet
from gangway.roles import PASSENGER_ROLES
from gangway.sources.tables import read_table
from tests import brute_force
from tests.helpers import SIMPLE_ROLES, make_simple_table


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    """Return a training set with cells in several partitions to test cross-task aggregation."""
    df = read_table(spark, awkward_dir, "passengers")
    training_set = TrainingSet(df, Preprocessor.fit(df, PASSENGER_ROLES))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cells, "CELLS_PER_PARTITION", 70)
        assert training_set.cells.table.rdd.getNumPartitions() > 2
    return training_set


@pytest.fixture(scope="module")
def arrays(training):
    """Return the training feature vectors, labels and fold numbers as NumPy arrays."""
    df = training.rows.select(
        training.layout.vector(training.codes), "label", "fold_no"
    )
    return tuple(np.array(column) for column in zip(*df.collect()))


def test_splits_maximize_gain_within_constraints(training, arrays, many_partitions):
    specs = [
        TreeSpec(SampleSpec(None), 1, "gini"),
        TreeSpec(SampleSpec(None), 7, "entropy"),
        TreeSpec(SampleSpec(2), 3, "gini"),
        TreeSpec(SampleSpec(4), 1, "entropy"),
    ]
    max_depth = 6
    trees, counts = grow_trees(training, specs, max_depth)
    thresholds = [[0.5]] * training.layout.first_number_slot + training.cells.edges

    def check_subtree(spec, node, x, y, depth):
        assert counts[node].tolist() == [len(y), y.sum()]
        assert trees.value[node] == pytest.approx(y.mean())
        best_gain = brute_force.best_split_gain(
            x, y, thresholds, spec.impurity, spec.min_leaf_rows
        )
        if trees.is_leaf(node):
            assert depth == max_depth or best_gain < 1e-9
            return
        left_mask = x[:, trees.slot[node]] <= trees.threshold[node]
        assert best_gain > 0
        assert brute_force.gain(y, left_mask, spec.impurity) == pytest.approx(best_gain)
        for child, mask in zip(trees.children[node], (left_mask, ~left_mask)):
            assert mask.sum() >= spec.min_leaf_rows
            check_subtree(spec, child, x[mask], y[mask], depth + 1)

    x, y, fold_no = arrays
    for root, spec in enumerate(specs):
        train_mask = fold_no != spec.sample.held_out
        check_subtree(spec, root, x[train_mask], y[train_mask], 0)


@pytest.mark.parametrize("others", [31, 32, 33, 3000])
def test_dominant_value_uses_one_bin_and_other_bins_stay_balanced(
    spark, many_partitions, others
):
    """97% of values are zero, which is the minimum of one column and mid-range in the other."""
    value_expr = f"1D + id % {others}"
    df = spark.range(100_000).selectExpr(
        f"IF(id < 3000, {value_expr}, 0) AS low",
        f"IF(id < 3000, {value_expr} - {others} / 2 - 0.25, 0) AS mid",
    )
    for name, edges in zip(df.columns, fit_bin_edges(df, df.columns, 32)):
        bin_sizes = np.bincount(
            np.searchsorted(edges[:-1], df.toArrow()[name].to_numpy())
        )
        assert len(bin_sizes) == 32
        assert sorted(bin_sizes)[-1] < 97_010
        assert sorted(bin_sizes)[-2] < 2.2 * 3000 / 31


def test_random_forest_is_independent_of_partitioning(spark, medium_dir, monkeypatch):
    df = read_table(spark, medium_dir, "passengers")
    preprocessor = Preprocessor.fit(df, PASSENGER_ROLES)

    def fit_forest(input_partitions, cells_per_partition):
        monkeypatch.setattr(cells, "CELLS_PER_PARTITION", cells_per_partition)
        training_set = TrainingSet(df.repartition(input_partitions), preprocessor)
        (model,) = fit_models(training_set, [Setting.of(RANDOM_FOREST, num_trees=10)])
        return model.classifier.trees.to_structs()

    assert fit_forest(1, 100_000) == fit_forest(7, 100_000) == fit_forest(7, 900)


@pytest.mark.parametrize("mean", [0, 1, 15, 16, 400, 10**9])
def test_hash_based_samples_follow_poisson_distribution(mean):
    samples = sample_poisson(np.full(200_000, mean), mix64(np.arange(200_000)))
    assert samples.mean() == pytest.approx(mean, abs=0.01 * mean**0.5)
    assert samples.var() == pytest.approx(mean, rel=0.02)


def test_bootstrap_samples_rows_rather_than_cells(spark):
    """Resampling 36 cells instead of 10,000 rows would inflate the stddev of sample sizes 17x."""
    df = make_simple_table(spark, 10_000)
    training_set = TrainingSet(df, Preprocessor.fit(df, SIMPLE_ROLES))
    specs = [TreeSpec(SampleSpec(None, bootstrap_id), 1) for bootstrap_id in range(200)]
    trees, counts = grow_trees(training_set, specs, 3, slots_per_split=2)

    assert training_set.cells.size == 36
    sample_sizes = counts[trees.roots, 0]
    assert sample_sizes.mean() == pytest.approx(10_000, abs=30)
    assert sample_sizes.std() == pytest.approx(100, rel=0.2)

    # Each root samples two of four feature slots, so about half split on the most predictive one.
    assert np.bincount(trees.slot[trees.roots]).max() == pytest.approx(100, abs=24)


def test_bootstrap_sample_is_consistent_across_passes(training, many_partitions):
    specs = [TreeSpec(SampleSpec(1, bootstrap_id), 2) for bootstrap_id in range(40)]
    trees, counts = grow_trees(training, specs, 5, slots_per_split=5)
    internal_nodes = [node for node in range(len(counts)) if not trees.is_leaf(node)]
    assert len(internal_nodes) > 200
    assert np.array_equal(
        counts[internal_nodes], counts[trees.children[internal_nodes]].sum(1)
    )
    assert counts[:, 0].min() >= 2


@pytest.mark.parametrize(
    "family, small, large",
    [
        (DECISION_TREE, {"max_depth": 2}, {"max_depth": 4}),
        (
            RANDOM_FOREST,
            {"num_trees": 4, "max_depth": 2},
            {"num_trees": 7, "max_depth": 4},
        ),
        (RANDOM_FOREST, {"num_trees": 4, "min_leaf_rows": 9}, {"num_trees": 4}),
        (BOOSTED_TREES, {"rounds": 2}, {"rounds": 4}),
    ],
)
def test_standalone_fit_matches_grid_fit(training, family, small, large):
    (standalone_model,) = fit_models(training, [Setting.of(family, **small)])
    grid_model, _ = fit_models(
        training, [Setting.of(family, **small), Setting.of(family, 1, **large)]
    )
    assert standalone_model.classifier.trees.to_structs() == [
        {**tree, "nodes": [pytest.approx(node) for node in tree["nodes"]]}
        for tree in grid_model.classifier.trees.to_structs()
    ]


def test_boosting_on_cells_matches_mllib_on_rows(spark):
    df = make_simple_table(spark, 3000)
    model = fit_model(df, SIMPLE_ROLES, Setting.of(BOOSTED_TREES, rounds=6))
    features_df = df.withColumn(
        "features", array_to_vector(model.preprocessor.features())
    )
    mllib_model = GBTClassifier(labelCol="y", maxIter=6, maxDepth=3, stepSize=0.1).fit(
        features_df
    )
    scored_df = mllib_model.transform(features_df).select(
        vector_to_array("probability")[1], model.probability()
    )
    expected, actual = zip(*scored_df.collect())
    assert actual == pytest.approx(expected, abs=1e-9)


def test_boosting_detects_rare_positives_with_skewed_cell_counts(spark):
    """A third of the rows have identical features. Only four rare-category rows are positive."""
    noise_exprs = [f"pmod(hash(id, {i}), 32) AS x{i}" for i in range(4)]
    distinct_df = spark.range(60_000).selectExpr(
        "id", "IF(id < 4, id + 1, 0) AS kind", *noise_exprs
    )
    duplicates_df = spark.range(30_000).selectExpr("id", "0", *["31"] * 4)
    df = distinct_df.union(duplicates_df).withColumn("y", F.expr("int(kind > 0)"))
    roles = replace(SIMPLE_ROLES, numeric=("x0", "x1", "x2", "x3"))
    model = fit_model(df, roles, Setting.of(BOOSTED_TREES, rounds=1, max_depth=1))
    assert df.filter((model.probability() > 0.5) != (F.col("y") == 1)).isEmpty()


def test_predictions_match_serialized_trees(spark, awkward_dir, training):
    (model,) = fit_models(training, [Setting.of(RANDOM_FOREST, num_trees=8)])
    df = read_table(spark, awkward_dir, "new_passengers")
    tree_structs = model.classifier.trees.to_structs()
    scored_df = df.select(model.preprocessor.features(), model.probability())
    for vector, actual in scored_df.collect():
        if vector is None:
            assert actual is None
        else:
            predictions = [
                brute_force.predict_tree(tree["nodes"], vector) for tree in tree_structs
            ]
            assert actual == pytest.approx(np.mean(predictions))


def test_decision_tree_handles_high_cardinality_column(spark):
    df = make_simple_table(spark, 9000, kinds=3000).withColumn(
        "kind", F.expr("IF(id % 3 = 0, -1, kind)")
    )
    df = df.withColumn("y", F.expr("int(kind = -1 AND x > 6)"))
    model = fit_model(df, SIMPLE_ROLES, Setting.of(DECISION_TREE))
    assert model.preprocessor.layout.width > 2000
    assert df.filter(model.probability() != F.col("y")).isEmpty()


@pytest.mark.parametrize(
    "setting",
    [Setting.of(LOGISTIC_REGRESSION), Setting.of(BOOSTED_TREES, rounds=2)],
    ids=lambda setting: setting.family,
)
def test_other_families_handle_high_cardinality_column(spark, setting):
    df = make_simple_table(spark, 9000, kinds=3000).withColumns(
        {"kind": F.expr("IF(id % 3 = 0, -1, kind)"), "y": F.expr("int(id % 3 = 0)")}
    )
    model = fit_model(df, SIMPLE_ROLES, setting)
    assert model.preprocessor.layout.width > 2000
    assert df.filter((model.probability() > 0.5) != (F.col("y") == 1)).isEmpty()


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_produces_constant_model(spark, label):
    df = make_simple_table(spark, 3).withColumn("y", F.lit(label))
    settings = [Setting.of(family) for family in FAMILIES if family != BOOSTED_TREES]
    settings.append(Setting.of(BOOSTED_TREES, rounds=2))
    for model in fit_models(
        TrainingSet(df, Preprocessor.fit(df, SIMPLE_ROLES)), settings
    ):
        ((probability,),) = df.select(model.probability()).distinct().collect()
        assert round(probability) == label


@pytest.mark.parametrize("family", FAMILIES)
def test_training_without_usable_rows_raises(spark, family):
    df = make_simple_table(spark, 5).withColumn("y", F.lit(7))
    with pytest.raises(ValueError, match="no usable rows"):
        fit_model(df, SIMPLE_ROLES, Setting.of(family))
