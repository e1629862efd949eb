"""Test suffix automaton parsing against substring search, and language ID on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from gangway.llm import plans
from gangway.llm.arrays import lengths_to_offsets, segments
from gangway.llm.languages import LanguageIdentifier
from gangway.llm.suffix_automaton import SuffixAutomaton
from gangway.session import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    evaluate_column,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit on a corpus where one language is underrepresented and a third of rows are identical."""
    languages = ["aa", "bb"] * 60 + ["cc"] * 2
    rows = [(i, generate_text(i, 150, lang), lang) for i, lang in enumerate(languages)]
    rows += [rows[0]] * 60 + [
        (None, None, "dd"),
        (-1, "123", "ee"),
        (-2, "unlabelled", None),
    ]
    return LanguageIdentifier.fit(
        with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    )


def count_phrases(exemplar: bytes, text: bytes) -> int:
    count = 0
    while text:
        longest = max(
            end for end in range(1, len(text) + 1) if end == 1 or text[:end] in exemplar
        )
        count, text = count + 1, text[longest:]
    return count


@pytest.mark.parametrize("length", [0, 1, 12, 400])
def test_automaton_parses_by_greedy_longest_match(length):
    rng = random.Random(length)
    exemplar = bytes(rng.choices(b"aab c", k=length))
    texts = [bytes(rng.choices(b"aaaabb cz", k=size)) for size in range(70)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(range(70))
    steps, row_indices = segments(data, offsets, 50)
    counts = np.bincount(row_indices, SuffixAutomaton.of(exemplar).count_phrases(steps))
    expected = [
        count_phrases(exemplar, text[:50]) + count_phrases(exemplar, text[50:])
        for text in texts
    ]
    assert counts.tolist() == expected


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = plans.identify_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "bb" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "aa" for doc_id in range(30)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate(labels)
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in plans.identify_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_prediction_uses_full_text(spark, many_partitions, identifier):
    languages = list(SYLLABLES) * 20
    texts = [generate_text(-i, 12, lang) for i, lang in enumerate(languages)]
    texts.append(generate_text("start", 2000, "aa") + generate_text("rest", 9000, "bb"))
    predictions = evaluate_column(spark, identifier.predict("text"), texts)
    assert [pred.lang for pred in predictions] == [*languages, "bb"]


def test_handles_edge_case_texts_and_unseen_language(spark, identifier):
    *predictions, unseen, known = evaluate_column(
        spark,
        identifier.predict("text"),
        [*EDGE_CASE_TEXTS, "слово", generate_text(-1, 50)],
    )
    assert identifier.languages == ["aa", "bb", "cc"]
    assert [i for i, pred in enumerate(predictions) if pred == ("und", 0, 0)] == [
        0,
        1,
        2,
        5,
    ]
    assert unseen.match_length < 1.5 < 5 < known.match_length


def test_handles_ties_and_empty_training_set(spark):
    same_text_df = create_local_df(
        spark, [(0, "same text", "yy"), (1, "same text", "xx")], SCHEMA
    )
    (tied,) = evaluate_column(
        spark, LanguageIdentifier.fit(same_text_df).predict("text"), ["text"]
    )
    assert (tied.lang, tied.score) == ("xx", 0.5)
    untrained = LanguageIdentifier.fit(same_text_df.limit(0)).predict("text")
    assert evaluate_column(spark, untrained, ["text"]) == [("und", 0, 0)]
