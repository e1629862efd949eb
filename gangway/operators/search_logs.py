"""Derive cross-validation scores, champion models and run states from model search logs.

The logs contain duplicates, retries and late-arriving entries. The latest entry is always selected
as the maximum of a struct that starts with the timestamp and id, which allows partial aggregation
in each task; a window would shuffle all entries of a large search to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.splits import FOLDS
from gangway.functions.values import finite_or_null, literal_array
from gangway.models.grids import FAMILIES

# Round means before comparing them so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9

_SETTING_KEY = ("search_id", "model_family", "setting_no")


def aggregate_setting_scores(fold_scores: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Return `fold_count`, `avg_auc` and the latest `params` per search, family and setting.

    Only the latest entry for each fold is used, even if it failed. `avg_auc` is null unless
    exactly `folds` of those entries succeeded.
    """
    latest_per_fold = fold_scores.groupBy(*_SETTING_KEY, "fold_no").agg(
        F.max(F.struct("logged_at", "score_id", "auc", "params")).alias("entry")
    )
    auc = finite_or_null("entry.auc")
    return latest_per_fold.groupBy(*_SETTING_KEY).agg(
        F.max("entry")["params"].alias("params"),
        F.count(auc).cast("int").alias("fold_count"),
        F.when(F.count(auc) == folds, F.avg(auc)).alias("avg_auc"),
    )


def mark_best_settings(scores: DataFrame) -> DataFrame:
    """Add an `is_best` flag for the setting with the highest `avg_auc` per search and family.

    Ties go to the lowest `setting_no`. The join key includes the setting to avoid the skew of
    joining on the search alone. `scores` is read twice.
    """
    best_settings = (
        scores.filter(F.col("avg_auc").isNotNull())
        .groupBy("search_id", "model_family")
        .agg(
            F.min(F.struct(_score_sort_key(), "setting_no"))["setting_no"].alias(
                "setting_no"
            )
        )
        .withColumn("is_best", F.lit(True))
    )
    return scores.join(best_settings, list(_SETTING_KEY), "left").fillna(
        {"is_best": False}
    )


def select_champions(
    scores: DataFrame, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Return the best fully evaluated setting for each search that has one.

    Ties are broken by position in `families` (unlisted families sort last, by code point), then
    by lowest `setting_no`.
    """
    family_position = F.array_position(
        literal_array(families, "string"), F.col("model_family")
    )
    precedence = F.when(family_position > 0, family_position).otherwise(
        len(families) + 1
    )
    sort_key = F.struct(
        _score_sort_key(), precedence, "model_family", "setting_no", "params", "avg_auc"
    )
    return (
        scores.filter(F.col("avg_auc").isNotNull())
        .groupBy("search_id", "model_family")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("search_id")
        .agg(
            F.min("best").alias("best"),
            F.count("*").cast("int").alias("families_compared"),
        )
        .select(
            "search_id",
            "best.model_family",
            "best.setting_no",
            F.col("best.params").alias("best_params"),
            F.col("best.avg_auc").alias("best_overall_cv_auc"),
            "families_compared",
        )
    )


def get_latest_run_states(events: DataFrame) -> DataFrame:
    """Return the latest state of each run, regardless of event arrival order.

    Supports batch and streaming input. Duplicate events only affect `event_count`, so deduplicate
    first if that count matters.
    """

    def latest_non_null(column):
        entry = F.struct("event_at", "event_id", column)
        return F.max(F.when(F.col(column).isNotNull(), entry))[column].alias(column)

    is_running = F.col("run_status") == "RUNNING"
    return (
        events.groupBy("run_id")
        .agg(
            latest_non_null("parent_run_id"),
            latest_non_null("run_name"),
            latest_non_null("run_status"),
            F.min(F.when(is_running, F.col("event_at"))).alias("started_at"),
            F.max("event_at").alias("ended_at"),
            F.count("*").alias("event_count"),
        )
        .withColumn("ended_at", F.when(~is_running, F.col("ended_at")))
    )


def select_finished_champions(fold_scores: DataFrame, events: DataFrame) -> DataFrame:
    """Return the champions of FINISHED searches, with the latest event time as `registered_at`."""
    finished_searches = (
        get_latest_run_states(events)
        .filter(F.col("run_status") == "FINISHED")
        .select(
            F.col("run_id").alias("search_id"), F.col("ended_at").alias("registered_at")
        )
    )
    return (
        select_champions(aggregate_setting_scores(fold_scores))
        .join(finished_searches, "search_id")
        .select(
            "model_family",
            "registered_at",
            "search_id",
            F.col("best_overall_cv_auc").alias("cv_auc"),
        )
    )


def _score_sort_key() -> Column:
    """Negate the rounded AUC so the best score sorts first in a struct of ascending keys."""
    return (-F.round("avg_auc", SCORE_DECIMALS)).alias("shortfall")
