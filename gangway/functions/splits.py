"""Train/test splits and cross-validation folds.

All of them hash a row's own values instead of drawing random numbers, so a row lands in the same
place whatever the partitioning, the other rows, or the number of times its task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default seed, share of training rows and number of cross-validation folds.
SEED = 42
TRAIN_PERCENT = 80
FOLDS = 5


def hash_bucket(key: str) -> Column:
    """A bucket from 0 to 99 that any system can recompute: MD5's first 32 bits modulo 100."""
    leading_bits = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10)
    return (leading_bits.cast("bigint") % 100).cast("int")


def bucket_to_split(bucket: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    return F.when(bucket < train_percent, "train").otherwise("test")


def random_split(
    columns: Sequence[str], train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """'train' or 'test'. Rows equal in `columns` stay together, so copies cannot leak into test."""
    return bucket_to_split(_seeded_bucket("split", columns, 100, seed), train_percent)


def random_fold(columns: Sequence[str], folds: int = FOLDS, seed: int = SEED) -> Column:
    """The fold, from 0, in which a row is validated; independent of its split."""
    return _seeded_bucket("fold", columns, folds, seed)


def _seeded_bucket(
    purpose: str, columns: Sequence[str], outcomes: int, seed: int
) -> Column:
    if not columns:
        raise ValueError(f"a {purpose} needs at least one column to tell rows apart")
    return F.pmod(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), *columns), F.lit(outcomes)
    ).cast("int")
