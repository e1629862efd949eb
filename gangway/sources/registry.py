"""The model registry: an append-only table with at most one model version per search."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.models.scoring import Model
from gangway.operators.ordering import add_row_numbers
from gangway.roles import Roles
from gangway.session import create_local_df
from gangway.sources.model_store import (
    ModelNotFound,
    classifier_to_struct,
    load_versions,
    model_columns_schema,
    preprocessor_to_struct,
)
from gangway.sources.revisions import AppendTable

_ENTRY_SCHEMA = (
    "model_family string, registered_at timestamp_ntz, search_id bigint, cv_auc double"
)


class ModelRegistry:
    """Stores each version's family, registration time, search ID, score and model, if available.

    Each merge is atomic because it writes a single table revision.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = AppendTable(spark, folder)

    def read(self) -> DataFrame:
        if self._table.last_revision() is None:
            return create_local_df(
                self.spark, [], f"model_version bigint, {_ENTRY_SCHEMA}"
            )
        return self._table.read(merge_schemas=True)

    def start_from(self, versions_df: DataFrame, roles: Roles) -> None:
        """Initialize the registry with externally versioned models, unless it already exists."""
        if self._table.last_revision() is None:
            with_roles_df = versions_df.withColumn("roles", F.lit(roles.to_json()))
            self._table.write(
                self.read().unionByName(with_roles_df, allowMissingColumns=True), 0
            )

    def merge(self, champions_df: DataFrame) -> None:
        """Register the champion models of searches that are not yet in the registry.

        New versions are numbered consecutively, ordered by `registered_at`, then `search_id`.
        """
        registry_df = self.read()
        revision = self._table.last_revision()
        max_version = registry_df.agg(F.max("model_version")).first()[0] or 0
        unregistered_df = champions_df.join(registry_df, "search_id", "left_anti")
        versioned_df = add_row_numbers(
            unregistered_df,
            ["registered_at", "search_id"],
            "model_version",
            max_version + 1,
        )
        if not versioned_df.isEmpty():
            self._table.write(versioned_df, 0 if revision is None else revision + 1)

    def register(
        self,
        model: Model,
        search_id: int,
        cv_auc: float | None,
        registered_at: datetime,
    ) -> None:
        """Register a fitted model as the next version, so it can be loaded from the registry."""
        roles = model.preprocessor.roles
        metadata = (
            model.classifier.family,
            registered_at,
            search_id,
            cv_auc,
            roles.to_json(),
        )
        model_structs = (
            preprocessor_to_struct(model.preprocessor),
            classifier_to_struct(model.classifier),
        )
        schema = f"{_ENTRY_SCHEMA}, roles string, {model_columns_schema(roles)}"
        self.merge(create_local_df(self.spark, [metadata + model_structs], schema))

    def load(self, version: int | None = None) -> Model:
        """Load the given model version, defaulting to the latest version with a stored model."""
        registry_df = self.read()
        if "roles" in registry_df.columns:
            registry_df = registry_df.filter(F.col("roles").isNotNull())
            if version is not None:
                registry_df = registry_df.filter(F.col("model_version") == version)
            if roles_json := registry_df.agg(
                F.max_by("roles", "model_version")
            ).first()[0]:
                return load_versions(
                    registry_df, Roles.from_json(roles_json), newest=1
                )[0]
        description = "model" if version is None else f"model of version {version}"
        raise ModelNotFound(f"no {description} is registered in {self._table.folder}")
