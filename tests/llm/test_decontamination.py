"""Test that retrieval pruning is lossless and only contaminated documents are reported."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gangway.llm import decontamination, plans
from gangway.llm.arrays import distinct_pairs, to_list_array, offsets_to_row_indices
from gangway.llm.bm25 import K1, B, Bm25Index, Statistics
from gangway.llm.decontamination import split_question_answer, with_matches
from gangway.llm.text import tokenise_alphanumeric
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
    words,
)

BENCHMARK_ITEMS = [
    (i, generate_text(("q", i), 15 + i * 3), generate_text(("a", i), 4))
    for i in range(40)
]


def matches(spark, texts, items=BENCHMARK_ITEMS, **kwargs):
    items_df = create_local_df(
        spark, items, "item_id bigint, question string, answer string"
    )
    docs_df = with_clashing_columns(make_documents(spark, texts))
    result_df = with_matches(docs_df, with_clashing_columns(items_df), **kwargs)
    assert result_df.columns == docs_df.columns
    return [row.matches for row in sorted(result_df.collect())]


def get_item_ids(matches_per_doc):
    return [[match.item_id for match in doc_matches] for doc_matches in matches_per_doc]


def brute_force_scores(entries, queries):
    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(
                1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (count * (K1 + 1) / (count + K1 * (1 - B + B * len(entry) / mean_length)))
            for word, count in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights.get(w, 0) for w in set(query)
            ) / sum(weights.values())
    return scores


@pytest.mark.parametrize("threshold", [0.05, 0.25, 0.6])
def test_wand_matches_exhaustive_search(spark, threshold):
    entries = [words(i, 1 + i % 30) for i in range(101)]
    queries = [words(-i, i % 70) + entries[i % 101][2:] for i in range(150)]
    hashes, offsets = tokenise_alphanumeric(pa.array(map(" ".join, entries)))[:2]
    df = spark.createDataFrame(
        pa.table({"words": to_list_array(hashes.view(np.int64), offsets)})
    )
    index = Bm25Index(hashes, offsets, Statistics.of(df, F.lit(True)))
    query_tokens = tokenise_alphanumeric(pa.array(map(" ".join, queries)))
    positions, terms = index.terms.find(query_tokens.hashes)
    hits = index.search(
        *distinct_pairs(offsets_to_row_indices(query_tokens.bounds)[positions], terms),
        threshold,
    )

    scores = brute_force_scores(entries, queries)
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert len(hits.scores) == len(expected) > 50
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected
    )


def test_finds_injected_passages_without_false_positives(spark, medium_dir):
    items = read_table_rows(medium_dir, "benchmark")
    expected = {
        doc["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].upper() in doc["text"].upper()
        ]
        for doc in read_table_rows(medium_dir, "documents")
    }
    rows = plans.find_contamination(spark, medium_dir).collect()
    assert any(expected.values())
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in rows
    } == expected
    assert all(row.contaminated == bool(row.matches) for row in rows)


@pytest.mark.parametrize("index_bytes, shard_entries", [(2**20, 2048), (9000, 16)])
def test_finds_item_at_any_offset(
    spark, many_partitions, monkeypatch, index_bytes, shard_entries
):
    monkeypatch.setattr(decontamination, "_SHARD_ENTRIES", shard_entries)
    texts = [
        f"{generate_text(i, i)} {BENCHMARK_ITEMS[i % 40][1]} {generate_text(-i, 50)}"
        for i in range(80)
    ]
    clean_texts = [generate_text(seed, 600) for seed in range(40)]
    actual = matches(spark, texts + clean_texts, max_index_bytes=index_bytes)
    assert get_item_ids(actual) == [[i % 40] for i in range(80)] + [[]] * 40


def test_scores_are_independent_of_index_sharding(spark, monkeypatch):
    texts = [" ".join(question.split()[3:]) for _, question, _ in BENCHMARK_ITEMS]
    items = [
        *BENCHMARK_ITEMS,
        (0, BENCHMARK_ITEMS[0][1].upper(), BENCHMARK_ITEMS[0][2]),
    ]
    baseline = matches(spark, texts, items)
    assert get_item_ids(baseline) == [[item_id] for item_id in range(40)]
    assert any(match.bm25 < 0.9 for (match,) in baseline)
    monkeypatch.setattr(decontamination, "_SHARD_ENTRIES", 8)
    assert matches(spark, texts, items, max_index_bytes=9000) == baseline


def test_verifies_question_and_answer_separately(spark):
    _, question, answer = BENCHMARK_ITEMS[8]
    edited = question.split()
    edited[10] = edited[25] = "changed"
    texts = [
        f"{generate_text(0, 40_000)} {question}\n{answer}",
        f"“{question.upper().replace(' ', ', ')}”",
        " ".join(edited),
        " ".join(sorted(question.split())),
        answer,
    ]
    (full_match,), (question_match,), (edited_match,), *others = matches(spark, texts)
    assert full_match == pytest.approx((8, 1, 1, 1))
    assert (question_match.question_overlap, question_match.answer_overlap) == (1, 0)
    assert edited_match.question_overlap == pytest.approx(37 / 39)
    assert others == [[], []]


def test_finds_long_verbatim_excerpt_of_long_item(spark):
    question = words("question", 150)
    answer = words("answer", 40)
    excerpts = [(question + answer)[start : start + 60] for start in range(131)]
    texts = [
        f"{generate_text(i, i)} {' '.join(excerpt)} {generate_text(-i, 50)}"
        for i, excerpt in enumerate(excerpts)
    ]
    boundary_cases = [
        question[:32],
        question[:31],
        [*question[:30], "changed", *question[31:60]],
    ]
    items = [*BENCHMARK_ITEMS, (99, " ".join(question), " ".join(answer))]
    actual = matches(spark, [*texts, *map(" ".join, boundary_cases)], items)
    assert get_item_ids(actual) == [[99]] * 132 + [[], []]
    assert actual[0][0].question_overlap == pytest.approx(60 / 150)


def test_finds_complete_answer_regardless_of_question_length(spark):
    answers = {
        length: generate_text(("answer", length), length) for length in (9, 10, 20)
    }
    items = [
        (length, generate_text(("question", length), 150), answer)
        for length, answer in answers.items()
    ]
    excerpts = [*answers.values(), answers[20].rsplit(" ", 1)[0]]
    actual = matches(
        spark,
        [
            f"{generate_text(1, 70)} {excerpt} {generate_text(2, 70)}"
            for excerpt in excerpts
        ],
        items,
    )
    assert get_item_ids(actual) == [[], [10], [20], []]
    assert (actual[1][0].question_overlap, actual[1][0].answer_overlap) == (0, 1)


def test_handles_edge_case_texts_and_items(spark):
    items = [
        (1, None, None),
        (2, "?", ""),
        (None, "two words", None),
        *[(3, "no", "break")] * 2,
    ]
    actual = matches(spark, EDGE_CASE_TEXTS, items)
    assert get_item_ids(actual) == [[], [], [], [], [None], [], [3], [], [], []]
    assert actual[4][0].answer_overlap is None
    assert matches(spark, EDGE_CASE_TEXTS, []) == [[]] * len(EDGE_CASE_TEXTS)
    assert matches(spark, []) == []


def test_splits_last_of_multiple_sentences_as_answer(spark):
    items_df = create_local_df(
        spark, zip(["One. Two?\nÉ three.", "Only one.", None]), "text string"
    )
    actual = split_question_answer(items_df).select("question", "answer").collect()
    assert actual == [("One. Two?", "É three."), ("Only one.", ""), ("", "")]
