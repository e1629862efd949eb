"""Save and load models as Parquet rows that any engine can read.

A model folder contains two single-row tables, `preprocessor` and `classifier`. A registry table
stores the same two structs in one row per version. The model family is stored with the
classifier, so callers do not need to specify it when loading.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.models.classifier import Classifier, Trees
from gangway.models.grids import FAMILIES
from gangway.models.preprocessor import Preprocessor
from gangway.models.scoring import Model
from gangway.roles import Roles
from gangway.session import collect_bounded, limit, create_local_df, run_concurrently

_NODE_TYPE = "struct<slot: int, threshold: double, left_node: int, right_node: int, leaf_value: double>"
_CLASSIFIER_TYPE = (
    "struct<intercept: double, weights: array<double>, "
    f"trees: array<struct<tree_weight: double, nodes: array<{_NODE_TYPE}>>>>"
)
_CLASSIFIER_SCHEMA = f"model_family string, classifier {_CLASSIFIER_TYPE}"


class ModelNotFound(LookupError):
    """Raised when the requested model is not in the registry."""


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, folder: str
) -> None:
    """Save the preprocessor to the model folder, overwriting any existing one."""
    row = (preprocessor.roles.to_json(), preprocessor_to_struct(preprocessor))
    schema = f"roles string, preprocessor {_preprocessor_type(preprocessor.roles)}"
    create_local_df(spark, [row], schema).write.mode("overwrite").parquet(
        f"{folder}/preprocessor"
    )


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    (row,) = spark.read.parquet(f"{folder}/preprocessor").collect()
    return _preprocessor_from_struct(row.preprocessor, Roles.from_json(row.roles))


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Save the classifier to the model folder, overwriting any existing one."""
    row = (classifier.family, classifier_to_struct(classifier))
    classifier_df = create_local_df(spark, [row], _CLASSIFIER_SCHEMA)
    classifier_df.write.mode("overwrite").parquet(f"{folder}/classifier")


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    classifier_df = spark.read.schema(_CLASSIFIER_SCHEMA).parquet(
        f"{folder}/classifier"
    )
    (row,) = classifier_df.toArrow().to_pylist()
    return _classifier_from_struct(row["classifier"], row["model_family"])


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    components = [
        (save_preprocessor, model.preprocessor),
        (save_classifier, model.classifier),
    ]
    run_concurrently(
        spark,
        [partial(save, spark, component, folder) for save, component in components],
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    loaders = [
        partial(load, spark, folder) for load in (load_preprocessor, load_classifier)
    ]
    return Model(*run_concurrently(spark, loaders))


def load_versions(
    registry_df: DataFrame, roles: Roles, newest: int | None = None
) -> list[Model]:
    """Load models from a registry table, latest version first, limited to `newest` if given.

    Versions registered only from a run log have no stored model and are skipped.
    """
    models_df = registry_df.filter(F.col("classifier").isNotNull()).orderBy(
        F.desc("model_version")
    )
    if newest is not None:
        models_df = models_df.limit(newest)
    config_key = "spark.gangway.maxLoadedVersions"
    rows = collect_bounded(
        models_df, limit(config_key), f"models to load; see {config_key}"
    ).to_pylist()
    if len(rows) < (newest or 1):
        raise ModelNotFound(
            f"the registry holds {len(rows)} of the {newest or 1} models needed"
        )
    models = [
        Model(
            _preprocessor_from_struct(row["preprocessor"], roles),
            _classifier_from_struct(row["classifier"], row["model_family"]),
            row["model_version"],
            row["registered_at"],
        )
        for row in rows
    ]
    return sorted(models, key=lambda model: -model.version)


def model_columns_schema(roles: Roles) -> str:
    """Return the DDL schema of a registry table's `preprocessor` and `classifier` columns."""
    return f"preprocessor {_preprocessor_type(roles)}, classifier {_CLASSIFIER_TYPE}"


def _preprocessor_type(roles: Roles) -> str:
    mean_fields = (f"`{column}_mean`: double" for column in roles.numeric)
    label_fields = (f"`{column}_labels`: array<string>" for column in roles.categorical)
    return f"struct<{', '.join([*mean_fields, *label_fields])}>"


def preprocessor_to_struct(preprocessor: Preprocessor) -> dict[str, Any]:
    means = {f"{column}_mean": mean for column, mean in preprocessor.means.items()}
    return means | {
        f"{column}_labels": labels for column, labels in preprocessor.labels.items()
    }


def classifier_to_struct(classifier: Classifier) -> dict[str, Any]:
    trees = classifier.trees.to_structs()
    return {
        "intercept": classifier.intercept,
        "weights": list(classifier.weights),
        "trees": trees,
    }


def _preprocessor_from_struct(struct: Mapping[str, Any], roles: Roles) -> Preprocessor:
    labels = {column: struct[f"{column}_labels"] for column in roles.categorical}
    means = {column: struct[f"{column}_mean"] for column in roles.numeric}
    return Preprocessor(roles, labels, means)


def _classifier_from_struct(struct: Mapping[str, Any], family: str) -> Classifier:
    if family not in FAMILIES:
        raise ValueError(f"cannot score with a model of the unknown family {family!r}")
    trees = Trees.from_structs(struct["trees"])
    return Classifier(family, struct["intercept"], tuple(struct["weights"]), trees)
