"""Import models trained and saved with MLlib, without retraining them."""

from itertools import groupby
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ImputerModel, StringIndexerModel, VectorAssembler
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from gangway.models import grids
from gangway.models.classifier import Classifier, Trees
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.roles import Roles

FAMILY_OF_CLASS = {
    "LogisticRegressionModel": grids.LOGISTIC_REGRESSION,
    "DecisionTreeClassificationModel": grids.DECISION_TREE,
    "RandomForestClassificationModel": grids.RANDOM_FOREST,
    "GBTClassificationModel": grids.BOOSTED_TREES,
}


def load_mllib_model(
    spark: SparkSession, pipeline_path: str, classifier_path: str, roles: Roles
) -> Model:
    """Load an MLlib feature pipeline and a classifier from any of the four supported families.

    The pipeline must build the feature vector described by `roles`: categorical columns indexed
    with unknown values kept and then one-hot encoded, mean-imputed numeric columns, and derived
    columns. Each assembler input name must start with the name of its source column.
    """
    reader = spark.read.schema("class string, numFeatures int")
    model_class, num_features = reader.json(f"{classifier_path}/metadata").first()
    family = FAMILY_OF_CLASS.get(model_class.rpartition(".")[2])
    if family is None:
        raise ValueError(f"cannot score with a {model_class}")

    if family == grids.LOGISTIC_REGRESSION:
        lr_model = LogisticRegressionModel.load(classifier_path)
        weights = tuple(lr_model.coefficients.toArray().tolist())
        classifier = Classifier(family, lr_model.intercept, weights)
        num_features = len(weights)
    else:
        classifier = Classifier(
            family, trees=read_trees(spark, classifier_path, family)
        )

    preprocessor = _read_pipeline(PipelineModel.load(pipeline_path), roles)
    if preprocessor.layout.width != num_features:
        raise ValueError(
            f"the classifier has {num_features} slots, not {preprocessor.layout.width}"
        )
    return Model(preprocessor, classifier)


def _read_pipeline(pipeline: PipelineModel, roles: Roles) -> Preprocessor:
    labels, means, assembler_cols = {}, {}, []
    for stage in pipeline.stages:
        if isinstance(stage, StringIndexerModel):
            input_cols = (
                stage.getInputCols()
                if stage.isSet("inputCols")
                else [stage.getInputCol()]
            )
            labels.update(
                zip(
                    map(_normalize_column_name, input_cols),
                    map(list, stage.labelsArray),
                )
            )
        elif isinstance(stage, ImputerModel):
            means.update(
                zip(
                    map(_normalize_column_name, stage.surrogateDF.columns),
                    stage.surrogateDF.first(),
                )
            )
        elif isinstance(stage, VectorAssembler):
            assembler_cols = stage.getInputCols()

    expected_cols = [*roles.categorical, *roles.numeric, *roles.derived]
    matches = [
        _normalize_column_name(name).startswith(_normalize_column_name(column))
        for name, column in zip(assembler_cols, expected_cols)
    ]
    if len(assembler_cols) != len(expected_cols) or not all(matches):
        raise ValueError(
            f"the pipeline assembles {assembler_cols}, but the roles describe {expected_cols}"
        )
    return Preprocessor(
        roles,
        {
            column: labels[_normalize_column_name(column)]
            for column in roles.categorical
        },
        {column: means[_normalize_column_name(column)] for column in roles.numeric},
    )


def read_trees(spark: SparkSession, path: str, family: str) -> Trees:
    """Read the trees from a saved MLlib model's node table."""
    nodes_df = spark.read.parquet(f"{path}/data")
    if family == grids.DECISION_TREE:
        nodes_df = nodes_df.select(
            F.lit(0).alias("treeID"), F.struct("*").alias("nodeData")
        )
    node_rows = sorted(
        nodes_df.select("treeID", "nodeData.*").collect(), key=lambda row: row[:2]
    )
    rows_by_tree = groupby(node_rows, lambda row: row.treeID)
    trees = [
        [_convert_node(row, family) for row in tree_rows]
        for _, tree_rows in rows_by_tree
    ]

    weights = [1 / len(trees)] * len(trees)
    if family == grids.BOOSTED_TREES:
        metadata_rows = spark.read.parquet(f"{path}/treesMetadata").collect()
        weights = [weight for _, _, weight in sorted(metadata_rows)]
    return Trees.from_structs(
        [
            {"tree_weight": weight, "nodes": nodes}
            for weight, nodes in zip(weights, trees)
        ]
    )


def _convert_node(node: Row, family: str) -> dict[str, Any]:
    if node.leftChild < 0:
        if family == grids.BOOSTED_TREES:
            return {"leaf_value": node.prediction}
        return {"leaf_value": sum(node.impurityStats[1:]) / sum(node.impurityStats)}

    split = node.split
    left = node.leftChild
    right = node.rightChild
    (threshold,) = split.leftCategoriesOrThreshold
    if split.numCategories > 0:
        # A split on a one-hot feature stores the left category; swap the children if it is 1.
        left, right = (right, left) if threshold else (left, right)
        threshold = 0.5
    return {
        "slot": split.featureIndex,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
    }


def _normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores, so FamilySize matches family_size."""
    return name.lower().replace("_", "")
