"""Tests that models imported from or exported to MLlib match MLlib's predicted probabilities."""

import json
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel, classification, feature
from pyspark.ml.functions import vector_to_array

from gangway.cli import main
from gangway.functions.row_checks import is_trainable
from gangway.models.classifier import Classifier, Trees
from gangway.models.grids import FAMILIES
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.roles import PASSENGER_ROLES, Roles
from gangway.session import create_local_df
from gangway.sources.mllib_export import export_model
from gangway.sources.mllib_models import load_mllib_model
from gangway.sources.tables import read_table

ESTIMATORS = (
    lambda: classification.LogisticRegression(regParam=0.01),
    lambda: classification.DecisionTreeClassifier(),
    lambda: classification.RandomForestClassifier(numTrees=5),
    lambda: classification.GBTClassifier(maxIter=3),
)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    names = ("passengers", "holdout_passengers")
    return [
        read_table(spark, small_dir, name).filter(is_trainable(PASSENGER_ROLES))
        for name in names
    ]


@pytest.fixture(scope="module")
def pipeline(tables):
    roles = PASSENGER_ROLES
    index_cols, one_hot_cols = (
        [f"{c}_{suffix}" for c in roles.categorical] for suffix in ("at", "slots")
    )
    imputed_cols = [f"{column}_filled" for column in roles.numeric]
    derived_sql = ", ".join(f"{sql} AS {name}" for name, sql in roles.derived.items())
    stages = [
        feature.StringIndexer(
            inputCols=roles.categorical, outputCols=index_cols, handleInvalid="keep"
        ),
        feature.OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        feature.Imputer(inputCols=roles.numeric, outputCols=imputed_cols),
        feature.SQLTransformer(
            statement=f"SELECT *, {derived_sql}, survived AS label FROM __THIS__"
        ),
        feature.VectorAssembler(
            inputCols=[*one_hot_cols, *imputed_cols, *roles.derived],
            outputCol="features",
        ),
    ]
    return Pipeline(stages=stages).fit(tables[0])


@pytest.fixture(scope="module")
def pipeline_path(pipeline, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('mllib')}/pipeline"
    pipeline.save(path)
    return path


def test_preprocessor_matches_mllib_feature_vectors(tables, pipeline):
    features_col = Preprocessor.fit(tables[0], PASSENGER_ROLES).features()
    comparison_df = pipeline.transform(tables[1]).select(
        vector_to_array("features"), features_col
    )
    for expected, actual in comparison_df.collect():
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "family, estimator", list(zip(FAMILIES, ESTIMATORS)), ids=FAMILIES
)
def test_imported_model_matches_mllib_for_each_family(
    spark, tables, pipeline, pipeline_path, tmp_path, family, estimator
):
    train_df, test_df = map(pipeline.transform, tables)
    mllib_model = estimator().fit(train_df)
    mllib_model.save(f"{tmp_path}/classifier")

    model = load_mllib_model(
        spark, pipeline_path, f"{tmp_path}/classifier", PASSENGER_ROLES
    )
    comparison_df = mllib_model.transform(test_df).select(
        vector_to_array("probability")[1], model.probability()
    )
    expected, actual = zip(*comparison_df.collect())
    assert model.classifier.family == family
    assert actual == pytest.approx(expected, abs=1e-12)


def test_export_overwrites_and_preserves_edge_case_labels_and_weights(spark, tmp_path):
    roles = Roles(categorical=("deck", "port"), numeric=("age",))
    preprocessor = Preprocessor(
        roles, {"deck": [], "port": ["", "__unknown"]}, {"age": 30.0}
    )

    def make_stump(weight, slot, threshold):
        split_node = {
            "slot": slot,
            "threshold": threshold,
            "left_node": 2,
            "right_node": 1,
        }
        return {
            "tree_weight": weight,
            "nodes": [split_node, {"leaf_value": 0.9}, {"leaf_value": 0.2}],
        }

    trees = [make_stump(0.6, 2, 30.0), make_stump(0.2, 0, 0.5)]
    classifiers = [Classifier(FAMILIES[0], 0.1, (1.0, -2.0, 0.01))] + [
        Classifier(family, 0.1, trees=Trees.from_structs(trees[:num_trees]))
        for family, num_trees in zip(FAMILIES[1:], (1, 2, 2))
    ]
    rows = [
        ("a", "", 30.0),
        (None, "__unknown", float("inf")),
        ("", None, 31.0),
        ("", "x", None),
    ]
    input_df = create_local_df(spark, rows, "deck string, port string, age double")
    for model in (Model(preprocessor, classifier) for classifier in classifiers):
        export_model(spark, model, str(tmp_path))
        scored_df = input_df
        for stage in ("preprocessor", "classifier"):
            scored_df = PipelineModel.load(f"{tmp_path}/{stage}").transform(scored_df)
        probabilities = scored_df.select(
            vector_to_array("probability")[1], model.probability()
        ).collect()
        assert [exported for exported, _ in probabilities] == pytest.approx(
            [native for _, native in probabilities]
        )


def test_import_registers_model_only_if_roles_match(
    spark, tables, pipeline, pipeline_path, tmp_path, capsys
):
    classifier_path = f"{tmp_path}/classifier"
    ESTIMATORS[0]().fit(pipeline.transform(tables[0])).save(classifier_path)
    mismatched_roles = replace(PASSENGER_ROLES, numeric=("fare", "age"))
    with pytest.raises(ValueError, match="the roles describe"):
        load_mllib_model(spark, pipeline_path, classifier_path, mismatched_roles)
    with pytest.raises(ValueError, match="cannot score with"):
        load_mllib_model(spark, pipeline_path, pipeline_path, PASSENGER_ROLES)

    # Synthetic passenger whose features strongly favour survival.
    body = {
        "Pclass": 1,
        "Sex": "female",
        "Age": 20,
        "SibSp": 0,
        "Parch": 1,
        "Fare": 90,
        "Embarked": "",
    }
    main(["import", f"{tmp_path}/work", pipeline_path, classifier_path])
    main(["predict", f"{tmp_path}/work", json.dumps(body)])
    assert json.loads(capsys.readouterr().out)["prediction_label"] == "Survived"
