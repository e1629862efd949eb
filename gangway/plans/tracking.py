"""Experiment tracking jobs that analyse the logs of past hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from gangway.operators.search_logs import (
    select_champions,
    select_finished_champions,
    mark_best_settings,
    aggregate_setting_scores,
)
from gangway.roles import PASSENGER_ROLES
from gangway.session import checkpoint_reliably
from gangway.sources.tables import read_table, stream_table
from gangway.streaming.monitoring import RunStatus
from gangway.workspace import Workspace, resolve_output_folder


def cv_setting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged setting's CV score, flagging the best per search and model family."""
    scores_df = aggregate_setting_scores(read_table(spark, data_dir, "fold_scores"))
    return mark_best_settings(checkpoint_reliably(scores_df))


def champion_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model family and setting of each logged search, including unfinished ones."""
    return select_champions(
        aggregate_setting_scores(read_table(spark, data_dir, "fold_scores"))
    )


def register_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the champions of finished searches into a registry initialised from the saved models.

    A rerun on the same folder adds only searches that have finished since the previous run.
    """
    registry = Workspace(spark, output_dir).registry
    registry.start_from(read_table(spark, data_dir, "saved_models"), PASSENGER_ROLES)
    log_dfs = (
        read_table(spark, data_dir, name) for name in ("fold_scores", "run_events")
    )
    registry.merge(select_finished_champions(*log_dfs))
    columns = ("model_version", "model_family", "registered_at", "search_id", "cv_auc")
    return registry.read().select(*columns)


def run_status_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the status event stream into a table holding the current state of each run."""
    job = RunStatus(spark, resolve_output_folder(spark, output_dir, "runs"))
    job.catch_up(stream_table(spark, data_dir, "run_events"))
    return job.runs.read()
