"""Test vectorised text helpers, salted joins and sampling against reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gangway.functions.draws import mix64
from gangway.llm.arrays import HashIndex
from gangway.llm.frames import (
    salted_left_join,
    salted_join,
    sample_texts,
    with_group_aggregates,
)
from gangway.llm.text import (
    tokenise_alphanumeric,
    map_texts,
    hash_ngrams,
    tokenise_whitespace,
)

TEXTS = st.lists(st.text("aAbé\x00  \n\x0b\x1c", max_size=40), max_size=8)


@given(TEXTS, st.integers(1, 5))
@settings(database=None, deadline=None, derandomize=True)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokens = tokenise_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    hashes, offsets = hash_ngrams(tokens.hashes, tokens.bounds, n)
    words_per_text = [
        re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts
    ]
    ngrams_per_text = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + bool(words))]
        for words in words_per_text
    ]
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in ngrams_per_text]
    all_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))


def test_tokenise_alphanumeric_ignores_case_and_punctuation():
    plain, punctuated = np.split(
        tokenise_alphanumeric(pa.array(["é strasse 1", "“É”—Straße 1!"])).hashes, 2
    )
    assert plain.tolist() == punctuated.tolist()


def test_hash_index_finds_only_indexed_keys():
    index = HashIndex(mix64(np.arange(0, 9000, 3)))
    query_keys = mix64(np.arange(9000))
    positions, key_indices = index.find(query_keys)
    assert positions.tolist() == list(range(0, 9000, 3))
    assert np.array_equal(index.keys[key_indices], query_keys[positions])


def test_map_texts_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        invalid_df.select(map_texts(lambda texts: texts, "text", "string")).first()[0]
        == "a�"
    )


def test_salting_distributes_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(21_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(21_000).selectExpr(
        "id AS key", "IF(id = 0, 7000, 1) AS members"
    )
    for joined_df in (
        salted_join(skewed_df, lookup_df, "key", spread_by="id"),
        with_group_aggregates(skewed_df, "key", spread_by="id", members=F.count("*")),
    ):
        actual = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().sort_by("id")
        )
        assert actual["members"].to_pylist() == [7000, 1, 1] * 7000
        assert np.bincount(actual["task"]).max() < 6000


def test_salted_left_join_distributes_duplicate_rows_across_partitions(
    spark, many_partitions
):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(21_000, numPartitions=28).selectExpr(key_expr)
    lookup_df = spark.range(0, 21_000, 2).selectExpr("id AS key", "-id AS value")
    rows = (
        salted_left_join(df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in rows) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 6000


def test_sample_is_bounded_per_stratum_and_deterministic(spark):
    df = spark.range(9000).selectExpr(
        "id", "'ten bytes.' AS text", "string(id < 5) AS kind"
    )
    sample = sorted(sample_texts(df, 40, 10**6, by="kind").collect())
    assert sorted(row.kind for row in sample) == ["false"] * 40 + ["true"] * 5
    assert (
        sorted(sample_texts(df.repartition(5), 40, 10**6, by="kind").collect())
        == sample
    )
    assert sample_texts(df, 40, 100).count() == 10


def test_sample_limits_rows_with_null_ids_before_shuffle(spark, capsys):
    df = spark.range(9000).selectExpr(
        "int(NULL) AS id", "string(id) AS text", "id % 2 AS kind"
    )
    sample_df = sample_texts(df, 40, 10**6, by="kind")
    assert sample_df.count() == 80
    sample_df.explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)
