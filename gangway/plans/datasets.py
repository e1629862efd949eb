"""Jobs that validate, split and profile the labelled data before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.row_checks import has_label, is_trainable, get_validation_errors
from gangway.functions.splits import hash_bucket, random_fold, bucket_to_split
from gangway.functions.values import finite_or_null
from gangway.operators.categories import count_categories, mark_modes
from gangway.operators.metrics import (
    include_empty_groups,
    compute_metrics,
    count_labels_by_score,
)
from gangway.operators.profiling import (
    describe_columns,
    estimate_distinct,
    union_datasets,
)
from gangway.roles import PASSENGER_ROLES
from gangway.session import create_local_df, run_concurrently
from gangway.sources.tables import read_table, replace_table
from gangway.workspace import resolve_output_folder

CANDIDATE_CATEGORIES = ("pclass", "sex", "embarked", "cabin", "ticket", "full_name")
CANDIDATE_SCORES = ("age", "fare", "pclass", "sibsp", "parch")


def check_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid training rows to separate tables and return the validation errors."""
    passengers = read_table(spark, data_dir, "passengers")
    valid_rows = passengers.filter(is_trainable(PASSENGER_ROLES))
    invalid_rows = passengers.filter(~is_trainable(PASSENGER_ROLES))
    invalid_rows = invalid_rows.withColumn(
        "faults", get_validation_errors(PASSENGER_ROLES)
    )
    folder = resolve_output_folder(spark, output_dir, "training-rows")
    _, quarantine = run_concurrently(
        spark,
        [
            lambda: replace_table(valid_rows, f"{folder}/usable_rows"),
            lambda: replace_table(invalid_rows, f"{folder}/faulty_rows"),
        ],
    )
    return quarantine.select("passenger_id", "faults")


def split_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split passengers 80/20 by the MD5 hash of their id and write them partitioned by split.

    The split is reproducible in any system, and adding rows never changes existing assignments.
    """
    splits = (
        read_table(spark, data_dir, "passengers")
        .withColumn("split_bucket", hash_bucket("passenger_id"))
        .withColumn("split", bucket_to_split(F.col("split_bucket")))
    )
    folder = resolve_output_folder(spark, output_dir, "splits")
    saved_splits = replace_table(splits, f"{folder}/splits", partition_by=["split"])
    return saved_splits.select("passenger_id", "split_bucket", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid row to the same cross-validation fold that every model search uses."""
    valid_rows = read_table(spark, data_dir, "passengers").filter(
        is_trainable(PASSENGER_ROLES)
    )
    fold_no = random_fold(PASSENGER_ROLES.key).alias("fold_no")
    return valid_rows.select("passenger_id", "survived", fold_no)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class, sex and port value in the training set and flag each column's mode."""
    passengers = read_table(spark, data_dir, "passengers")
    return mark_modes(count_categories(passengers, PASSENGER_ROLES.categorical))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for age and fare in the training, test and new datasets."""
    return union_datasets(
        {
            name: describe_columns(
                read_table(spark, data_dir, name), PASSENGER_ROLES.numeric
            )
            for name in ("passengers", "holdout_passengers", "new_passengers")
        }
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate column's cardinality to check whether it suits one-hot encoding."""
    datasets = {
        name: read_table(spark, data_dir, name)
        for name in ("passengers", "new_passengers")
    }
    return estimate_distinct(datasets, CANDIDATE_CATEGORIES, combined_name="both")


def column_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each numeric column as a predictor of survival."""
    scores = [
        F.struct(
            F.lit(column).alias("score_column"), finite_or_null(column).alias("score")
        )
        for column in CANDIDATE_SCORES
    ]
    scored_rows = (
        read_table(spark, data_dir, "passengers")
        .filter(has_label(PASSENGER_ROLES))
        .select("survived", F.inline(F.array(*scores)))
        .filter(F.col("score").isNotNull())
    )
    label_counts = count_labels_by_score(
        scored_rows, "score", "survived", by=["score_column"]
    )
    all_groups = create_local_df(spark, zip(CANDIDATE_SCORES), "score_column string")
    metrics = compute_metrics(
        include_empty_groups(label_counts, all_groups), by=["score_column"]
    )
    return metrics.select("score_column", "positives", "negatives", "auc")
