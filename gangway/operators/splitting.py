"""Train/test split and fold assignment for records that have no key and may have duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.splits import (
    FOLDS,
    SEED,
    TRAIN_PERCENT,
    random_fold,
    random_split,
)
from gangway.session import get_shuffle_partitions

COPIES_PER_BLOCK = 4096


def assign_train_test_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ('train' or 'test') based on each row's values and duplicate index.

    The assignment is independent of partitioning and of other rows.
    """
    split = random_split([*df.columns, "copy_no"], train_percent, seed)
    return number_duplicates(df).select(*df.columns, split.alias("split"))


def assign_folds(
    df: DataFrame, key: Sequence[str], folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `fold_no` based on `key`, or on row values and duplicate index if `key` is empty."""
    if key:
        return df.withColumn("fold_no", random_fold(key, folds, seed))
    fold_no = random_fold([*df.columns, "copy_no"], folds, seed)
    return number_duplicates(df).withColumn("fold_no", fold_no).drop("copy_no")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add `copy_no`, a zero-based index within each group of identical rows.

    Duplicates are shuffled as a single row with a count, then exploded back in blocks. Only blocks
    after a row's first are repartitioned, which spreads heavily duplicated rows across tasks.
    """
    distinct_rows = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("last_copy"))
    block_starts = F.sequence(
        F.lit(COPIES_PER_BLOCK), "last_copy", F.lit(COPIES_PER_BLOCK)
    )
    overflow_blocks = (
        distinct_rows.filter(F.col("last_copy") >= COPIES_PER_BLOCK)
        .withColumn("copy_no", F.explode(block_starts))
        .repartition(get_shuffle_partitions(df), *df.columns, "copy_no")
    )
    blocks = distinct_rows.withColumn("copy_no", F.lit(0)).unionByName(overflow_blocks)
    block_end = F.least("last_copy", F.col("copy_no") + COPIES_PER_BLOCK - 1)
    copy_no = F.explode(F.sequence("copy_no", block_end))
    return blocks.select(*df.columns, copy_no.alias("copy_no"))
