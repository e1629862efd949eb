"""Evaluate models on labelled holdout data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.row_checks import is_trainable
from gangway.functions.splits import SEED
from gangway.models.scoring import Model
from gangway.operators.categories import melt_categories
from gangway.operators.metrics import (
    include_empty_groups,
    compute_metrics,
    count_labels_by_score,
)
from gangway.operators.ordering import add_row_numbers
from gangway.operators.splitting import number_duplicates
from gangway.session import create_local_df, ensure_min_partitions


def score_labelled_rows(df: DataFrame, model: Model) -> DataFrame:
    """Filter to labelled rows that can be scored and add a `probability` column."""
    valid_df = df.filter(is_trainable(model.preprocessor.roles))
    return valid_df.withColumn("probability", model.probability())


def count_labels_by_probability(df: DataFrame, model: Model) -> DataFrame:
    """Count positives and negatives among valid rows for each distinct predicted probability."""
    return count_labels_by_score(
        score_labelled_rows(df, model), "probability", model.preprocessor.roles.label
    )


def evaluate_classifier(df: DataFrame, model: Model) -> DataFrame:
    """Return a single row of counts, AUC and accuracy from `compute_metrics`."""
    return compute_metrics(count_labels_by_probability(df, model))


def evaluate_classifiers(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute `evaluate_classifier` metrics per model in one scan; `model_no` indexes `models`."""
    roles = models[0].preprocessor.roles
    probabilities = F.array(*(model.probability() for model in models))
    valid_df = ensure_min_partitions(df.filter(is_trainable(roles)))
    scored_df = valid_df.select(
        roles.label, F.posexplode(probabilities).alias("model_no", "score")
    )
    counts_df = count_labels_by_score(scored_df, "score", roles.label, by=["model_no"])
    model_ids_df = create_local_df(
        df.sparkSession, zip(range(len(models))), "model_no int"
    )
    return compute_metrics(
        include_empty_groups(counts_df, model_ids_df), by=["model_no"]
    )


def rate_segments(df: DataFrame, model: Model, columns: Sequence[str]) -> DataFrame:
    """Compute `evaluate_classifier` metrics for each distinct value of each column.

    Segments are keyed by `feature` and `category`. Nulls form their own segment.
    """
    label_col = model.preprocessor.roles.label
    segment_cols = ["feature", "category"]
    melted_df = melt_categories(
        score_labelled_rows(df, model), columns, keep=[label_col, "probability"]
    )
    return compute_metrics(
        count_labels_by_score(melted_df, "probability", label_col, by=segment_cols),
        by=segment_cols,
    )


def permutation_importance(
    df: DataFrame, model: Model, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compute the drop in AUC when each input column's raw values are permuted across valid rows.

    `columns` must list every column the model reads. Rows are ordered by a seeded hash and each
    takes the next row's value, giving a pseudorandom cyclic permutation that is reproducible.
    """
    roles = model.preprocessor.roles
    valid_df = number_duplicates(
        df.filter(is_trainable(roles)).select(roles.label, *columns)
    )
    sort_keys = [F.xxhash64(F.lit(seed), *valid_df.columns), *valid_df.columns]
    numbered_df = add_row_numbers(valid_df, sort_keys, "row_no")
    prev_row_no = F.pmod(F.col("row_no") - 1, max(numbered_df.count(), 1))
    shifted_df = numbered_df.select(
        prev_row_no.alias("row_no"), F.struct(*columns).alias("given")
    )

    def build_variant(permuted_col: str | None):
        values = (
            F.col("given")[name] if name == permuted_col else F.col(name)
            for name in columns
        )
        return F.struct(*(value.alias(name) for value, name in zip(values, columns)))

    variants = F.posexplode(F.array(*map(build_variant, [None, *columns]))).alias(
        "variant_no", "inputs"
    )
    variants_df = (
        numbered_df.join(shifted_df, "row_no")
        .select(roles.label, variants)
        .select("*", "inputs.*")
    )
    counts_df = count_labels_by_score(
        variants_df.withColumn("score", model.probability()),
        "score",
        roles.label,
        by=["variant_no"],
    )
    variant_ids_df = create_local_df(
        df.sparkSession, zip(range(len(columns) + 1)), "variant_no int"
    )
    metrics_df = compute_metrics(
        include_empty_groups(counts_df, variant_ids_df), by=["variant_no"]
    )
    baseline, *permuted_metrics = sorted(metrics_df.collect())
    return create_local_df(
        df.sparkSession,
        [
            (name, baseline.row_count, baseline.auc, row.auc)
            for name, row in zip(columns, permuted_metrics)
        ],
        "feature string, row_count bigint, baseline_auc double, shuffled_auc double",
    ).withColumn("importance", F.col("baseline_auc") - F.col("shuffled_auc"))
