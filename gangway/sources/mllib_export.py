"""Export a model in MLlib's native format, so Spark can score with it without this library.

An export has two folders, `preprocessor` and `classifier`. Each is a `PipelineModel` of built-in
stages, so `PipelineModel.load` works for any model family. The model is not retrained.
"""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.ml import PipelineModel, Transformer, classification, feature
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import SparkSession

from gangway.functions.values import sql_double
from gangway.models import grids
from gangway.models.classifier import Classifier
from gangway.models.layout import FeatureLayout
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.session import create_local_df
from gangway.sources.files import temporary_folder
from gangway.sources.mllib_models import FAMILY_OF_CLASS

# The schema MLlib uses to persist a tree node.
_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)
_REGRESSION_TREE_CLASS = "regression.DecisionTreeRegressionModel"
_CLASSIFICATION_TREE_CLASS = "classification.DecisionTreeClassificationModel"


def export_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Overwrite the export in `folder`. Its preprocessor drops rows that cannot be scored."""
    pipeline_stages = {
        "preprocessor": _build_preprocessor_stages(spark, model.preprocessor),
        "classifier": [
            _to_mllib_classifier(
                spark, model.classifier, model.preprocessor.layout.width
            )
        ],
    }
    for name, stages in pipeline_stages.items():
        PipelineModel(stages).write().overwrite().save(f"{folder}/{name}")


def build_vector_stages(
    spark: SparkSession, layout: FeatureLayout, input_cols: Sequence[str]
) -> list[Transformer]:
    """Build stages that encode `input_cols` as a `features` vector, sparse if mostly zero."""
    category_sizes = {
        name: size for name, size in zip(input_cols, layout.label_counts) if size
    }
    one_hot_cols = [f"{name}_slots" for name in category_sizes]
    assembler_cols = [*one_hot_cols, *input_cols[len(layout.label_counts) :]]
    assembler = feature.VectorAssembler(
        inputCols=assembler_cols, outputCol="features", handleInvalid="skip"
    )
    if not category_sizes:
        return [assembler]
    # The encoder infers each size from the maximum index (the unknown category), which it drops.
    max_indices_df = create_local_df(
        spark,
        [category_sizes.values()],
        ", ".join(f"`{name}` int" for name in category_sizes),
    )
    return [
        feature.OneHotEncoder(
            inputCols=list(category_sizes), outputCols=one_hot_cols
        ).fit(max_indices_df),
        assembler,
    ]


def _build_preprocessor_stages(
    spark: SparkSession, preprocessor: Preprocessor
) -> list[Transformer]:
    roles = preprocessor.roles
    labels_by_column = {
        column: labels for column, labels in preprocessor.labels.items() if labels
    }
    indexers = [
        feature.StringIndexerModel.from_labels(
            labels, column, f"{column}_position", "keep"
        )
        for column, labels in labels_by_column.items()
    ]
    # Cast to strip the label metadata, because the encoder rejects empty label names.
    column_exprs = {
        f"{column}_index": f"CAST(`{column}_position` AS INT)"
        for column in labels_by_column
    }
    for column, mean in preprocessor.means.items():
        is_finite = f"abs(DOUBLE(`{column}`)) < DOUBLE('inf')"
        column_exprs[f"{column}_filled"] = (
            f"IF({is_finite}, DOUBLE(`{column}`), {sql_double(mean)})"
        )
    extra_columns_sql = "".join(
        f", {sql} AS `{name}`" for name, sql in (column_exprs | roles.derived).items()
    )
    input_cols = [
        *(f"{column}_index" for column in roles.categorical),
        *(f"{column}_filled" for column in roles.numeric),
        *roles.derived,
    ]
    return [
        *indexers,
        feature.SQLTransformer(statement=f"SELECT *{extra_columns_sql} FROM __THIS__"),
        *build_vector_stages(spark, preprocessor.layout, input_cols),
    ]


def _to_mllib_classifier(
    spark: SparkSession, classifier: Classifier, num_features: int
) -> Transformer:
    """Build an MLlib model by writing and loading its files, as it has no public constructor."""
    (class_name,) = (
        class_name
        for class_name, family in FAMILY_OF_CLASS.items()
        if family == classifier.family
    )
    with temporary_folder(spark, "export") as folder:
        if classifier.family == grids.LOGISTIC_REGRESSION:
            extra_metadata = _write_coefficients(spark, classifier, folder)
        else:
            extra_metadata = _write_trees(spark, classifier, folder)
        metadata = _build_metadata_json(
            spark,
            f"classification.{class_name}",
            numFeatures=num_features,
            **extra_metadata,
        )
        create_local_df(spark, [[metadata]], "value string").write.text(
            f"{folder}/metadata"
        )
        return getattr(classification, class_name).load(folder)


def _write_coefficients(
    spark: SparkSession, classifier: Classifier, folder: str
) -> dict[str, Any]:
    num_features = len(classifier.weights)
    coefficients = DenseMatrix(1, num_features, classifier.weights, isTransposed=True)
    row = Vectors.dense([classifier.intercept]), coefficients
    coefficients_df = spark.createDataFrame(
        [row], ["interceptVector", "coefficientMatrix"]
    )
    select_exprs = (
        "2 AS numClasses",
        f"{num_features} AS numFeatures",
        "*",
        "false AS isMultinomial",
    )
    coefficients_df.selectExpr(*select_exprs).write.parquet(f"{folder}/data")
    return {}


def _write_trees(
    spark: SparkSession, classifier: Classifier, folder: str
) -> dict[str, Any]:
    """Write the trees in MLlib's format and return the extra model metadata.

    MLlib trees have no intercept and its forests are unweighted. Boosted models store the
    intercept as an extra tree; other models fold the intercept and weights into the leaf values.
    """
    trees = classifier.trees.to_structs()
    intercept = classifier.intercept
    is_boosted = classifier.family == grids.BOOSTED_TREES
    if is_boosted and intercept:
        trees.append({"tree_weight": 1.0, "nodes": [{"leaf_value": intercept}]})

    def serialize_node(node_id: int, node: dict[str, Any], weight: float) -> tuple:
        leaf_value = node.get("leaf_value", 0.0)
        probability = intercept + len(trees) * weight * leaf_value
        if is_boosted:
            node_stats = leaf_value, 0.0, [1, leaf_value, leaf_value**2]
        else:
            node_stats = float(probability > 0.5), 0.0, [1 - probability, probability]
        if "slot" not in node:
            return node_id, *node_stats, 1, -1.0, -1, -1, (-1, [], -1)
        split = node["slot"], [node["threshold"]], -1
        return (
            node_id,
            *node_stats,
            1,
            0.0,
            node["left_node"],
            node["right_node"],
            split,
        )

    nodes = [
        (tree_id, serialize_node(node_id, node, tree["tree_weight"]))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree["nodes"])
    ]
    nodes_df = create_local_df(
        spark, nodes, f"treeID int, nodeData struct<{_NODE_SCHEMA}>"
    ).coalesce(1)
    params = {"impurity": "variance" if is_boosted else "gini"}
    if classifier.family == grids.DECISION_TREE:
        nodes_df = nodes_df.select("nodeData.*")
    else:
        tree_class = (
            _REGRESSION_TREE_CLASS if is_boosted else _CLASSIFICATION_TREE_CLASS
        )
        tree_metadata = _build_metadata_json(spark, tree_class, paramMap=params)
        metadata_rows = [
            (tree_id, tree_metadata, tree["tree_weight"] if is_boosted else 1.0)
            for tree_id, tree in enumerate(trees)
        ]
        metadata_df = create_local_df(
            spark, metadata_rows, "treeID int, metadata string, weights double"
        )
        metadata_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes_df.write.parquet(f"{folder}/data")
    if classifier.family == grids.RANDOM_FOREST:
        params["numTrees"] = len(trees)
    return {"paramMap": params, "numTrees": len(trees)}


def _build_metadata_json(spark: SparkSession, kind: str, **extra_metadata: Any) -> str:
    identifiers = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": kind.partition(".")[2],
    }
    defaults = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "paramMap": {},
        "defaultParamMap": {},
    }
    return json.dumps(identifiers | defaults | {"numClasses": 2} | extra_metadata)
