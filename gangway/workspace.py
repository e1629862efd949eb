"""Directory layout for the artifacts shared between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.session import new_scratch_path
from gangway.sources.registry import ModelRegistry
from gangway.sources.run_log import RunLog


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return `output_dir` if given, otherwise a new scratch path in shared storage."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, purpose)


class Workspace:
    """Artifact paths under one root folder, which defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, "workspace")
        self.prepared = f"{self.folder}/prepared"
        self.quarantine = f"{self.folder}/quarantine"
        self.modes_file = f"{self.folder}/modes.json"
        self.model = f"{self.folder}/model"
        self.champion_file = f"{self.folder}/champion.json"
        self.scores_file = f"{self.folder}/scores.json"
        self.drift_report = f"{self.folder}/drift_report"
        self.run_log = RunLog(spark, f"{self.folder}/run_log")
        self.registry = ModelRegistry(spark, f"{self.folder}/registry")

    def split_folder(self, split: str) -> str:
        return f"{self.prepared}/split={split}"

    def read_split(self, split: str) -> DataFrame:
        """Read the prepared 'train' or 'test' split, scanning only its partition."""
        return (
            self.spark.read.parquet(self.prepared)
            .filter(F.col("split") == split)
            .drop("split")
        )
