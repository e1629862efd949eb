"""DataFrame helpers shared by the corpus operators: materialisation, salted joins and sampling."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gangway.session import (
    collect_bounded,
    new_scratch_path,
    session_settings,
    get_shuffle_partitions,
    ensure_min_partitions,
)

MAX_STRATA = 1_000

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 4
_ROWS_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Partition a scan across all cores and default the session to small Arrow batches.

    An explicitly configured batch size is preserved. Small batches matter because texts are long,
    and both the JVM and each Python worker retain the memory of their largest batch.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "8m"))
    return ensure_min_partitions(df)


def stored(
    df: DataFrame, parent_dir: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialise `df` to a new Parquet directory in shared storage, under `parent_dir` if given.

    Executor loss cannot change the result afterwards, so its shuffle files are cleaned up.
    The output is partitioned by the `by` columns, which enables partition pruning on them.
    """
    spark = df.sparkSession
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "corpus")
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=list(by) or None, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join `df` to a lookup table with one row per key, salting the key to handle skew.

    The salt is a hash of `spread_by`, which distributes each key's rows across all partitions.
    Each lookup row is replicated only for the salts that occur with its key.
    """
    salted = df.withColumn("salt", _compute_salt(df, spread_by))
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"]).drop("salt")


def salted_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table with one row per key, handling skew even from duplicate rows.

    Rows with hot keys are salted by their source partition id. Only a few hot keys per shuffle
    partition are broadcast, after which no remaining key can dominate a partition. The join
    always shuffles, so Python UDFs before and after it never run in the same task.
    """
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salt_counts = (
        df.groupBy(key).agg(F.ceil(F.count("*") / _ROWS_PER_SALT)).toDF("hot", "salts")
    )
    top_keys = (
        salt_counts.filter("salts > 1").orderBy(F.desc("salts"), "hot").limit(max_salts)
    )
    hot_keys = F.broadcast(
        df.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    )
    num_salts = F.least(F.coalesce("salts", F.lit(1)), F.lit(max_salts))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, F.col(key).eqNullSafe(F.col("hot")), "left")
        return joined.withColumn("salt", salt).drop("hot", "salts")

    salted = add_salt(df, F.spark_partition_id() % num_salts)
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, "salt"], "left").drop("salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    If `having` is given, keep only the rows of groups whose aggregates satisfy it.
    """
    salted = df.withColumn("salt", _compute_salt(df, spread_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"), *agg_exprs)
    if having is not None:
        groups = groups.filter(having)
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int, by: str | None = None
) -> DataFrame:
    """Return a deterministic sample of distinct rows, stratified on the `by` column if given.

    `df` must have `id` and `text` columns. Rows are taken in id hash order until either limit is
    reached, so the sample is independent of partitioning. `draw` is the row number in that order.
    """
    stratum = F.col(by) if by else F.lit("")
    sizes = df.groupBy(stratum.alias("stratum")).agg(
        F.approx_count_distinct(F.xxhash64("id"))
    )
    strata, counts = (
        collect_bounded(sizes, MAX_STRATA, "values to sample by").to_pydict().values()
    )

    # Prefilter so that only about twice the requested number of rows reach the window.
    fractions = [(2 * max_rows + 100) / count for count in counts]
    fraction = F.lit(max(fractions, default=1.0))
    if len(strata) > 1:
        fraction = F.map_from_arrays(F.lit(strata), F.lit(fractions))[stratum]
    subset = df.filter(F.xxhash64("id") / 2.0**64 + 0.5 <= fraction).distinct()

    window = Window.partitionBy(stratum).orderBy(F.xxhash64("id"), *df.columns)
    # Duplicate ids all pass the prefilter. A rank-only filter can be pushed below the shuffle.
    ranked = subset.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= max_rows
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    bytes_before = F.coalesce(F.sum(F.octet_length("text")).over(preceding), F.lit(0))
    return (
        ranked.withColumn("fits", bytes_before < max_bytes).filter("fits").drop("fits")
    )


def _compute_salt(df: DataFrame, spread_by: str) -> Column:
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    return F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
