"""Near-duplicate document detection using one-permutation MinHash with LSH banding.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each signature band is hashed to a bucket. Members are compared only with the bucket's centre,
   so a bucket of n documents yields n - 1 candidate pairs instead of all pairs.
3. Candidates are verified on the full shingle sets, and verified links form connected components.
4. Two members can be similar to each other without being similar to their centre. For buckets that
   still span several components, `find_residual_links` finds these links exactly.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gangway.llm import minhash
from gangway.llm.arrays import to_list_array, to_struct_array
from gangway.llm.components import connected_components
from gangway.llm.frames import salted_join, stored, with_group_aggregates
from gangway.llm.residual_links import is_similar, find_residual_links
from gangway.llm.text import as_text, map_texts
from gangway.sources.files import temporary_folder


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Shingles are the distinct n-grams of `shingle_words` words, after splitting on whitespace and
    lowercasing A to Z. A shorter text has one shingle. Documents are linked if the Jaccard
    similarity of their shingle sets is at least `similarity`; a pair exactly at the threshold
    shares no bucket with a probability of about `miss_rate`. `component_id` is the smallest
    integer id in the connected component, and the document with that id is marked `kept`.

    Null and blank texts are never linked. Rows that share an id count as one document with the
    links of all its texts. Rows with a null id are neither linked nor kept.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("similarity must be in (0, 1] and shingle_words positive")
    threshold = Fraction(similarity).limit_denominator(10_000)
    rows_per_band = minhash.choose_rows_per_band(similarity, miss_rate)
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"), as_text(text_column)
    )
    # `key` distinguishes different texts that share an id.
    texts = texts.toDF("id", "text").withColumn(
        "key", F.struct("id", F.hash("text").alias("hash"))
    )

    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        signatures = stored(
            _compute_text_signatures(texts, shingle_words, rows_per_band), temp_dir
        )
        valid_signatures = signatures.filter("size > 0 AND key.id IS NOT NULL")
        duplicates = stored(_find_identical_sets(valid_signatures), temp_dir)
        members = stored(
            _get_bucket_members(valid_signatures.join(duplicates, "key", "anti")),
            temp_dir,
        )
        shingle_sets = stored(
            _compute_candidate_shingles(texts, members, shingle_words), temp_dir
        )

        centre = F.min(F.struct(-F.col("centrality"), "key"))["key"]
        candidates = with_group_aggregates(
            members, "bucket", "key", centre=centre
        ).filter("key != centre")
        candidates = stored(candidates.select("bucket", "key", "centre"), temp_dir)
        initial_components = connected_components(
            _verify_candidates(candidates, shingle_sets, threshold), temp_dir
        )

        unresolved = shingle_sets.join(
            _find_unresolved_candidates(candidates, initial_components), "key"
        )
        links = initial_components.union(duplicates.select("key.id", "original.id"))
        links = links.union(
            stored(find_residual_links(unresolved, threshold, temp_dir), temp_dir)
        )
        components = connected_components(links, temp_dir)

        shingle_counts = signatures.select(F.col("key.id").alias("node"), "size")
        component_id = F.coalesce("root", "node")
        return stored(
            shingle_counts.join(components, "node", "left").select(
                F.col("node").alias(id_column),
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                F.coalesce(component_id == F.col("node"), F.lit(False)).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **settings
) -> DataFrame:
    """Return one row per group from `find_near_duplicate_groups`, with all its columns.

    Keeps the row with the smallest id, breaking ties by text in descending order.
    """
    groups = find_near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **settings
    )
    kept_ids = groups.filter("kept").select(F.col("component_id").alias("id"))
    keyed_docs = docs.select(
        F.col(id_column).cast("bigint").alias("id"), F.struct(docs["*"]).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(keyed_docs.row[text_column].desc())
    )
    deduplicated = keyed_docs.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(kept_ids, "id", "semi").select("row.*")


def _compute_text_signatures(
    texts: DataFrame, shingle_words: int, rows_per_band: int
) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        shingles, offsets = minhash.compute_shingle_sets(batch, shingle_words)
        buckets = minhash.compute_lsh_buckets(
            minhash.compute_signatures(shingles, offsets), rows_per_band
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        return to_struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(
                [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in shingle_sets
                ]
            ),
            buckets=to_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * buckets.shape[1]
            ),
        )

    signature = map_texts(
        compute_batch_signatures,
        "text",
        "size bigint, fingerprint binary, buckets array<bigint>",
    )
    return texts.select("key", signature.alias("signature")).select(
        "key", "signature.*"
    )


def _find_identical_sets(signatures: DataFrame) -> DataFrame:
    """Map each duplicate's `key` to `original`, the smallest key with the same shingle set."""
    grouped = with_group_aggregates(
        signatures.select("key", "fingerprint"),
        "fingerprint",
        spread_by="key",
        having=F.col("texts") > 1,
        texts=F.count("*"),
        original=F.min("key"),
    )
    return grouped.filter("key != original").select("key", "original")


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one member, along with their `centrality`.

    Centrality is the total size of a member's shared buckets. It is highest for the text that the
    others are variants of.
    """
    memberships = signatures.dropDuplicates(["key"]).select(
        "key", F.explode("buckets").alias("bucket")
    )
    shared_buckets = with_group_aggregates(
        memberships,
        "bucket",
        spread_by="key",
        having=F.col("members") > 1,
        members=F.count("*"),
    )
    centrality = F.sum("members").over(Window.partitionBy("key"))
    return shared_buckets.select("bucket", "key", centrality.alias("centrality"))


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets only for the texts that will be compared."""

    def compute_batch_shingles(batch: pa.Array) -> pa.Array:
        return to_list_array(*minhash.compute_shingle_sets(batch, shingle_words))

    candidate_texts = texts.join(
        members.select("key").distinct(), "key", "semi"
    ).dropDuplicates(["key"])
    return candidate_texts.select(
        "key",
        map_texts(compute_batch_shingles, "text", "array<bigint>").alias("shingles"),
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    with_shingles = (
        candidates.select("key", "centre").distinct().join(shingle_sets, "key")
    )
    pairs = salted_join(
        with_shingles,
        shingle_sets.toDF("centre", "centre_shingles"),
        "centre",
        spread_by="key",
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre_shingles")).cast(
        "bigint"
    )
    total_size = F.size("shingles").cast("bigint") + F.size("centre_shingles")
    return pairs.filter(is_similar(intersection_size, total_size, threshold)).select(
        "key.id", "centre.id"
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `key` and `component` from buckets whose candidates span multiple components."""
    labelled = candidates.join(
        components, F.col("key.id") == F.col("node"), "left"
    ).select("bucket", "key", F.coalesce("root", "key.id").alias("component"))
    spans_components = F.min("component") != F.max("component")
    unresolved = with_group_aggregates(
        labelled, "bucket", "key", having=F.col("mixed"), mixed=spans_components
    )
    return unresolved.select("key", "component").distinct()
