"""Frequency-ordered label indexing for columns with too many distinct values to store in a model.

The labels stay in a DataFrame: they are ranked with a distributed sort and applied with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import as_category
from gangway.operators.ordering import add_row_numbers


def rank_labels(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null `label` with its `row_count` and `label_index` (0 is most frequent)."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(as_category(column).alias("label"))
        .agg(F.count("*").alias("row_count"))
    )
    return add_row_numbers(
        counts_df, [F.desc("row_count"), F.asc("label")], "label_index"
    )


def apply_label_index(
    df: DataFrame, labels_df: DataFrame, column: str, key: str
) -> DataFrame:
    """Add `<column>_index` from stored labels; null and unseen values map to the label count.

    The join is salted by the hash of `key` to avoid skew. A label with more rows than an average
    shuffle partition is split into proportionally many shards, and nulls get one shard per
    partition. There are always fewer hot keys than partitions and only their hashes are broadcast,
    so the broadcast does not grow with the data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    label_count, total_rows = labels_df.agg(F.count("*"), F.sum("row_count")).first()
    rows_per_partition = (total_rows or 0) // num_partitions + 1
    hot_keys_df = F.broadcast(
        labels_df.filter(F.col("row_count") > rows_per_partition)
        .groupBy(F.xxhash64("label").alias("label_hash"))
        .agg(F.ceil(F.max("row_count") / rows_per_partition).alias("shards"))
    )

    def add_shard_count(input_df):
        default_shards = F.when(F.col("label").isNull(), num_partitions).otherwise(1)
        joined_df = input_df.withColumn("label_hash", F.xxhash64("label")).join(
            hot_keys_df, "label_hash", "left"
        )
        return joined_df.withColumn("shards", F.coalesce("shards", default_shards))

    nested_df = df.select(
        F.struct("*").alias("row"), as_category(column).alias("label")
    )
    salted_df = add_shard_count(nested_df).select(
        "row", "label", F.pmod(F.xxhash64(F.col("row")[key]), "shards").alias("shard")
    )
    replicated_df = add_shard_count(labels_df).select(
        "label",
        "label_index",
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    return salted_df.join(replicated_df, ["label", "shard"], "left").select(
        "row.*", F.coalesce("label_index", F.lit(label_count)).alias(f"{column}_index")
    )
