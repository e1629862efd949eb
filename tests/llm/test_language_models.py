"""Test context-mixing probabilities and training, and check that unigram scores are exact."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from gangway.llm import context_mixing, plans
from gangway.llm.context_mixing import ContextMixingModel, ContextOrders
from gangway.llm.unigrams import UnigramModel
from gangway.session import get_shuffle_partitions
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
    words,
)

TRAINING_TEXTS = [
    *(generate_text(seed, 200) for seed in range(100)),
    *EDGE_CASE_TEXTS[:8],
]


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(
        with_clashing_columns(make_documents(spark, TRAINING_TEXTS))
    )


def scores(spark, model, texts, **kwargs) -> list:
    scored_df = model.score(
        with_clashing_columns(make_documents(spark, texts)), "doc_id", **kwargs
    )
    return scored_df.orderBy("doc_id").drop("doc_id").collect()


def tokenize(text) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def unigram_scores(training_texts, texts) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
            ),
        )
        for token_counts in (
            [counts[token] for token in tokenize(text)] for text in texts
        )
    ]


def modelled(text) -> bytes:
    return b"\n" * 7 + b" ".join(tokenize(text)[:-1]) + b"\n"


def count_byte_contexts(texts) -> Counter:
    return Counter(
        (content[pos - order : pos], content[pos])
        for content in map(modelled, texts)
        for pos in range(7, len(content))
        for order in ContextOrders().orders
    )


@cache
def bit_counts() -> Counter:
    counts = Counter()
    for (context, byte), count in count_byte_contexts(TRAINING_TEXTS).items():
        for bit_pos in range(8):
            counts[context, f"{byte:08b}"[: bit_pos + 1]] += count
    return counts


def log_odds(context: bytes, prefix: str) -> float:
    ones, zeros = (bit_counts()[context, prefix + bit] for bit in "10")
    return round(8 * math.log((ones + 0.4) / (zeros + 0.4))) / 8


def reference_bitwise_score(model, text: str) -> float:
    """Return the code length in bits, updating the mixer and probability map after each bit."""
    content, total_bits = modelled(text), 0.0
    for pos in range(len(content) - 7):
        if pos % context_mixing._SEGMENT_BYTES == 0:
            weights = model.mixer.weights.astype(float)
            corrections = model.mixer.corrections.astype(float)
        contexts = [
            content[pos + 7 - order : pos + 7] for order in model.contexts.orders
        ]
        gate = context_mixing._GATES[content[pos + 6]]
        for bit_pos, bit in enumerate(map(int, f"{content[pos + 7]:08b}")):
            prefix = f"{content[pos + 7]:08b}"[:bit_pos]
            inputs = np.array([log_odds(context, prefix) for context in contexts])
            logit = weights[gate, :, bit_pos] @ inputs
            bucket = bit_pos, min(int(abs(logit)), context_mixing._MAP_BUCKETS - 1)
            probability = 1 / (
                1 + math.exp(-logit - np.sign(logit) * corrections[bucket])
            )
            total_bits -= math.log2(probability if bit else 1 - probability)
            error = bit - 1 / (1 + math.exp(-logit))
            weights[gate, :, bit_pos] += context_mixing._MIXER_RATE * error * inputs
            corrections[bucket] += (
                context_mixing._MAP_RATE * np.sign(logit) * (bit - probability)
            )
    return total_bits


def test_unigram_scores_are_exact_and_context_mixing_is_competitive(spark, medium_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    )
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id, _ in docs]
    training_texts = [
        text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = sorted(plans.score_with_language_model(spark, medium_dir).collect())

    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in training_texts)
    }
    expected = unigram_scores(training_texts, [text for _, text in docs])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    # Allow a margin: unlike the unigram model, context mixing encodes each
    # out-of-vocabulary word byte by byte.
    test_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in test_rows) > 1.05 * sum(
        row.base_score for row in test_rows
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_unigram_join_and_lookup_paths_agree(spark, many_partitions, common_words):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(-1, 300)] * 2]
    unigram_model = UnigramModel.fit(make_documents(spark, TRAINING_TEXTS))
    docs_df = with_clashing_columns(make_documents(spark, texts))
    scored_df = unigram_model.score(
        docs_df, "doc_id", "word", common_words=common_words
    )
    rows = sorted(scored_df.collect())
    assert [row[-3:] for row in rows] == unigram_scores(TRAINING_TEXTS, texts)
    assert rows[-1][1:] == rows[-2][1:] and rows[0].word == "x"


def test_context_counts_match_reference(model):
    actual = [
        (
            (
                context.to_bytes(8, "little", signed=True)[-(context & 255) :],
                packed & 255,
            ),
            packed >> 8,
        )
        for context, _, next_byte_counts in model.counts.collect()
        for packed in next_byte_counts
    ]
    assert sorted(actual) == sorted(count_byte_contexts(TRAINING_TEXTS).items())


def test_unseen_contexts_do_not_collide_with_training_contexts(spark):
    # Random letters produce over a million contexts, none of which contains a digit.
    rng = random.Random(0)
    training_texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8000)) for _ in range(100)
    ]
    digits = "".join(rng.choices("0123456789", k=900))
    noise_model = ContextMixingModel.fit(make_documents(spark, training_texts))
    short, long = scores(spark, noise_model, [digits[:100], digits])
    assert long.bits - short.bits == pytest.approx(8 * 800)


@pytest.mark.parametrize("common_pairs", [0, 500, context_mixing.MAX_COMMON_PAIRS])
def test_scores_match_bitwise_reference(spark, many_partitions, model, common_pairs):
    texts = [*EDGE_CASE_TEXTS[:8], generate_text(-1, 400), generate_text(-2, 30, "bb")]
    rows = scores(spark, model, texts, common_pairs=common_pairs)
    assert [row.bits for row in rows] == pytest.approx(
        [reference_bitwise_score(model, t) for t in texts], rel=1e-3
    )
    assert all(
        row.log10_probability == pytest.approx(-row.bits * math.log10(2))
        for row in rows
    )


def test_rare_contexts_are_shuffled_in_batches(spark, model, monkeypatch):
    texts = [generate_text(-seed, 2000) for seed in (1, 2)]
    expected = scores(spark, model, texts)
    map_blocks = context_mixing._map_blocks
    joined_row_counts = []

    def spy_map_blocks(func, blocks_df, rare_df, *args):
        joined_row_counts.append(rare_df.count())
        return map_blocks(func, blocks_df, rare_df, *args)

    monkeypatch.setattr(context_mixing, "_map_blocks", spy_map_blocks)
    assert scores(spark, model, texts, common_pairs=0) == expected
    assert (
        0 < sum(joined_row_counts) <= len(texts) * spark.sparkContext.defaultParallelism
    )


def test_mixer_tiling_is_bounded_and_preserves_results(model, monkeypatch):
    head, _ = context_mixing._split_by_frequency(
        model.counts, model.contexts, context_mixing.MAX_COMMON_PAIRS
    )
    texts = pa.array(
        ["", "x" * 1023, "1" * 1024, *(generate_text(-n, 40 * n) for n in range(1, 9))]
    )
    empty_lookups = dict.fromkeys(model.contexts.orders, ([], []))
    segments, text_indices, _ = head.segments(texts, empty_lookups)
    bits = model.mixer.bits(segments)
    learned_values = model.mixer.learned(segments)
    expected = [reference_bitwise_score(model, text) for text in texts.to_pylist()]
    assert np.bincount(text_indices, bits) == pytest.approx(expected, rel=1e-4)

    exp, sizes = np.exp, []
    monkeypatch.setattr(context_mixing, "_TILE_ROWS", 3)
    monkeypatch.setattr(np, "exp", lambda x, out: sizes.append(x.size) or exp(x, out))
    assert np.array_equal(model.mixer.bits(segments), bits)
    assert np.array_equal(model.mixer.learned(segments), learned_values)
    assert max(sizes) == 8 * 3


def test_ngram_counts_shuffle_one_row_per_task_and_shard(
    spark, many_partitions, monkeypatch
):
    texts_df = make_documents(spark, TRAINING_TEXTS[:100]).select("text").repartition(2)
    repartition = type(texts_df).repartitionById
    shuffled_row_counts = []

    def spy_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return repartition(df, *args)

    monkeypatch.setattr(type(texts_df), "repartitionById", spy_repartition)
    counts = context_mixing._count_contexts(texts_df, ContextOrders()).collect()
    assert (
        sum(row["count"] for row in counts)
        == count_byte_contexts(TRAINING_TEXTS[:100]).total()
    )
    assert 0 < sum(shuffled_row_counts) <= 2 * get_shuffle_partitions(texts_df)


def test_merge_preserves_ngram_counts_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(context_mixing, "_BUFFERED_GRAMS", 20)
    partials = [
        (np.arange(start, start + 10), np.full(10, start)) for start in range(1, 100, 3)
    ]
    merged = list(context_mixing._merge_gram_counts(partials))
    assert 1 < len(merged) < len(partials)
    actual, expected = (
        np.bincount(*map(np.concatenate, zip(*batches)))
        for batches in (merged, partials)
    )
    assert np.array_equal(actual, expected)


def test_documents_with_duplicate_ids_are_scored_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(context_mixing, "_TRAINING_STEPS", 1)
    docs = [(1, "a"), (1, "a"), (1, "a b"), (None, "a b c"), (None, "a b c d")]
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        plans.score_with_language_model(spark, str(tmp_path))
        .orderBy("n_tokens")
        .collect()
    )
    assert [(row.doc_id, row.n_tokens) for row in rows] == [
        (n, len(tokenize(t))) for n, t in docs
    ]
    lengths = [-row.score / math.log10(2) / row.bits_per_byte for row in rows]
    assert lengths == pytest.approx([len(text) + 1 for _, text in docs])


def test_mixer_trains_on_end_of_long_text(spark):
    # The last gate is only used for bytes that follow a digit, and the first 600 KB has no digits.
    text = "word " * 120_000 + "1234567890" * 3000
    mixer = ContextMixingModel.fit(make_documents(spark, [text])).mixer
    untrained = context_mixing.Mixer.untrained(len(ContextOrders().orders))
    assert np.abs(mixer.weights - untrained.weights)[2].max() > 1e-5


def test_mixer_trains_on_all_texts_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_TRAINING_STEPS", 2)
    texts = [*(" ".join(words(seed, 20)) for seed in range(3000)), "1 22 333 " * 20]
    docs_df = make_documents(spark, texts)
    baseline = ContextMixingModel.fit(docs_df.coalesce(1)).mixer
    partitioned = ContextMixingModel.fit(docs_df, common_pairs=100).mixer
    assert np.abs(baseline.weights[2] - 1 / len(ContextOrders().orders)).max() > 1e-5
    assert partitioned.weights == pytest.approx(baseline.weights, abs=1e-6)
    assert partitioned.corrections == pytest.approx(baseline.corrections, abs=1e-6)


def test_in_distribution_text_has_fewer_bits_per_byte(spark, model):
    text = generate_text(-1, 500)
    scrambled = "".join(random.Random(0).sample(text, len(text)))
    rows = scores(spark, model, [text, scrambled, generate_text(-1, 500, "bb")])
    assert rows[0].bits_per_byte < 2 < 4 < min(row.bits_per_byte for row in rows[1:])


def test_score_is_independent_of_case_whitespace_and_other_rows(spark, model):
    text = generate_text(-3, 700)
    (expected,) = scores(spark, model, [text])
    rows = scores(
        spark, model, [*EDGE_CASE_TEXTS, *[text.upper().replace(" ", " \n")] * 40]
    )
    assert set(rows[len(EDGE_CASE_TEXTS) :]) == {expected}
    assert all(0 < row.bits < math.inf for row in rows)


def test_models_handle_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    untrained = ContextMixingModel.fit(empty_df)
    assert [row.bits for row in scores(spark, untrained, [None, "abc"])] == [8, 32]
    assert scores(spark, untrained, []) == []
    assert UnigramModel.fit(empty_df).score(
        make_documents(spark, ["a b"])
    ).collect() == [(3, 0, 0.0)]
