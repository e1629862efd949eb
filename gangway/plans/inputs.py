"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from gangway.models.scoring import Model
from gangway.operators.drift import Baseline
from gangway.roles import PASSENGER_ROLES
from gangway.session import ensure_min_partitions
from gangway.sources.model_store import load_versions, model_columns_schema
from gangway.sources.tables import read_table, table_path

_SAVED_MODELS_SCHEMA = (
    "model_version bigint, registered_at timestamp_ntz, model_family string, "
    + model_columns_schema(PASSENGER_ROLES)
)


def saved_models(
    spark: SparkSession, data_dir: str, newest: int | None = None
) -> list[Model]:
    """Load the registered models in descending version order."""
    registry = spark.read.schema(_SAVED_MODELS_SCHEMA).parquet(
        table_path(data_dir, "saved_models")
    )
    return load_versions(registry, PASSENGER_ROLES, newest)


def load_current_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed model, which is the highest registered version across all families."""
    return saved_models(spark, data_dir, newest=1)[0]


def compute_training_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    """Compute the drift baseline from all rows of the training set."""
    return Baseline.learn(read_table(spark, data_dir, "passengers"), PASSENGER_ROLES)


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw text table with enough partitions to parse it in parallel on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, table))
