"""Jobs that evaluate registered models on the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway import stages
from gangway.functions.values import literal_array
from gangway.models.evaluation import (
    permutation_importance,
    evaluate_classifiers,
    rate_segments,
    score_labelled_rows,
    count_labels_by_probability,
)
from gangway.operators.metrics import compute_confusion_counts, compute_roc_curve
from gangway.plans.inputs import load_current_model, saved_models
from gangway.roles import PASSENGER_ROLES
from gangway.session import create_local_df
from gangway.sources.tables import read_table
from gangway.workspace import Workspace


def evaluate_champion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the deployed model's test AUC and accuracy; write to the scores file and run log."""
    model = load_current_model(spark, data_dir)
    metrics = stages.evaluate(
        _read_test_set(spark, data_dir), model, Workspace(spark, output_dir)
    )
    return create_local_df(
        spark,
        [
            (
                model.version,
                model.classifier.family,
                metrics.row_count,
                metrics.auc,
                metrics.accuracy,
            )
        ],
        "model_version bigint, model_family string, test_rows bigint, final_test_auc double, "
        "final_test_accuracy double",
    )


def roc_curve_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return about 1,000 exact ROC points for the deployed model, regardless of test set size."""
    return compute_roc_curve(
        count_labels_by_probability(
            _read_test_set(spark, data_dir), load_current_model(spark, data_dir)
        )
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's confusion matrix and accuracy at thresholds from 1% to 99%."""
    scored_rows = score_labelled_rows(
        _read_test_set(spark, data_dir), load_current_model(spark, data_dir)
    )
    return compute_confusion_counts(scored_rows, "probability", PASSENGER_ROLES.label)


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's AUC and accuracy for each class, sex and port segment."""
    model = load_current_model(spark, data_dir)
    return rate_segments(
        _read_test_set(spark, data_dir), model, PASSENGER_ROLES.categorical
    ).select(
        "feature",
        "category",
        F.col("row_count").alias("test_rows"),
        F.col("positives").alias("survivors"),
        "accuracy",
        "auc",
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and accuracy for every registered version in a single scan of the test set."""
    models = saved_models(spark, data_dir)
    versions = literal_array([model.version for model in models], "bigint")
    families = literal_array([model.classifier.family for model in models], "string")
    return evaluate_classifiers(_read_test_set(spark, data_dir), models).select(
        versions[F.col("model_no")].alias("model_version"),
        families[F.col("model_no")].alias("model_family"),
        F.col("row_count").alias("test_rows"),
        "auc",
        "accuracy",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input column's permutation importance (test AUC drop) for the deployed model."""
    roles = PASSENGER_ROLES
    model = load_current_model(spark, data_dir)
    input_columns = (*roles.categorical, *roles.numeric, *roles.required)
    importances = permutation_importance(
        _read_test_set(spark, data_dir), model, input_columns
    )
    return importances.withColumnRenamed("row_count", "test_rows")


def _read_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_passengers")
