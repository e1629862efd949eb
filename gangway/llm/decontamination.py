"""Benchmark decontamination: detect benchmark test items in training documents.

The items are indexed with BM25. Every passage of every document is used as a query, and all items
scoring above a threshold become candidates. Each candidate is then verified by the n-gram overlap
of its question and answer with the document. This takes one scan of the corpus and no shuffle.

Words are alphanumeric tokens, compared ignoring case and punctuation.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    to_list_array,
    offsets_to_row_indices,
    find_run_starts,
    to_struct_array,
)
from gangway.llm.bm25 import Bm25Index, Statistics
from gangway.llm.frames import salted_left_join, stored
from gangway.llm.text import (
    Words,
    as_text,
    tokenise_alphanumeric,
    map_texts,
    hash_ngrams,
)
from gangway.sources.files import temporary_folder

# Maximum number of words per index entry. Passages are twice as long and overlap by half, so a
# copied entry is always fully contained in one passage.
ENTRY_WORDS = 32

_SHARD_ENTRIES = 2048
_ITEM_BYTES = 128
_LAST_SENTENCE_PATTERN = r"(?sU)^(.*[.?!:])\s+(\W*\w.*)$"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    An item is a candidate if a passage reaches `min_score` of an entry's BM25 score against
    itself. An item's word is covered if it is in an n-gram of `ngram_words` words that also occurs
    in the document. The item matches if the covered words of its question and answer total at
    least `min_overlap` of the question's length, and at least `min_words` (or the whole item, if
    shorter). Regardless of question length, it also matches if the document contains
    `long_run_words` consecutive words of the item, or a complete answer of at least `min_words`.
    """

    min_score: float = 0.5
    ngram_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    long_run_words: int = ENTRY_WORDS


def with_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    text_column: str = "text",
    max_index_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add or replace `matches`, the benchmark items found in each row's text, sorted by id.

    `items` has the columns `item_id`, `question` and `answer`. A match has `item_id`, `bm25` (the
    best passage score), and `question_overlap` and `answer_overlap`, the fractions of words
    covered; the overlap is null for a question or answer without words. Null and empty texts have
    no matches, items without words never match, and duplicate items are reported once.

    Each task holds an index of at most roughly `max_index_bytes` of items. A larger benchmark is
    hash-partitioned to that size; each partition takes one scan of the texts, and the matches are
    joined back. IDF weights are computed over all items, so the limit does not affect the result.
    """
    items = items.select("item_id", as_text("question"), as_text("answer"))
    items = items.toDF("item_id", "question", "answer").distinct()
    item_bytes = F.octet_length("question") + F.octet_length("answer") + _ITEM_BYTES
    num_parts = 1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // max_index_bytes
    match_type = (
        f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, bm25: double, "
        "question_overlap: double, answer_overlap: double>>"
    )
    bucketed = items.withColumn("part", F.pmod(F.xxhash64(*items.columns), num_parts))
    entries = bucketed.select("part", F.explode(_hash_entry_words(rule)).alias("words"))

    def search(part: int) -> Column:
        in_part = F.col("part") == part
        table = (
            bucketed.filter(in_part)
            .toArrow()
            .sort_by([(c, "ascending") for c in items.columns])
        )
        index = ItemIndex(table, rule, Statistics.of(entries, in_part))
        return map_texts(index.matches, text_column, match_type)

    if num_parts == 1:
        return docs.withColumn("matches", F.sort_array(F.array_distinct(search(0))))
    key = F.sha2(as_text(text_column), 256).alias("key")
    scans = (
        docs.select(key, F.explode(search(part)).alias("match"))
        for part in range(num_parts)
    )
    with temporary_folder(docs.sparkSession, "matches") as temp_dir:
        hits = reduce(DataFrame.union, (stored(df, temp_dir) for df in scans))
        grouped = stored(hits.groupBy("key").agg(F.collect_set("match").alias("found")))
    joined = salted_left_join(
        docs.select(key, F.struct(docs["*"]).alias("row")), grouped, "key"
    )
    matches = F.sort_array(F.coalesce("found", F.array()))
    return joined.select(joined.row.withField("matches", matches).alias("row")).select(
        "row.*"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, text_column: str = "text", **settings
) -> DataFrame:
    """Return the rows for which `with_matches` finds no match, preserving all columns."""
    nested = docs.select(
        F.struct(docs["*"]).alias("row"), F.col(text_column).alias("text")
    )
    return (
        with_matches(nested, items, **settings)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def split_question_answer(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Split each text into `question` and `answer` (the last sentence, if there are several)."""
    text = as_text(text_column)
    question, answer = (
        F.regexp_extract(text, _LAST_SENTENCE_PATTERN, group) for group in (1, 2)
    )
    question = F.when(answer == "", text).otherwise(question)
    return items.withColumns({"question": question, "answer": answer})


class ItemIndex:
    """BM25 index of a bounded set of items, sharded to keep the dense block-max tables small."""

    def __init__(self, items: pa.Table, rule: MatchRule, benchmark: Statistics):
        self.ids = items["item_id"].combine_chunks()
        self.rule = rule
        self.items = _HashedItems(
            items["question"].combine_chunks(), items["answer"].combine_chunks()
        )
        entries = [
            (item, entry)
            for item in range(len(items))
            for entry in self.items.entries(item, rule)
        ]
        self.shards = []
        for start in range(0, len(entries), _SHARD_ENTRIES):
            shard = sorted(
                entries[start : start + _SHARD_ENTRIES], key=lambda pair: len(pair[1])
            )
            entry_to_item, words = zip(*shard)
            offsets = lengths_to_offsets([len(entry) for entry in words])
            index = Bm25Index(np.concatenate(words), offsets, benchmark)
            self.shards.append((index, np.array(entry_to_item)))

    def matches(self, texts: pa.Array) -> pa.ListArray:
        words = tokenise_alphanumeric(texts)
        rows, items, scores = self._retrieve(words)
        covered, lengths = np.zeros((2, len(rows), 2))
        is_quoted = np.zeros(len(rows), bool)
        for pair_start, pair_end in pairwise([*find_run_starts(rows), len(rows)]):
            word_start, word_end = words.bounds[rows[pair_start] : rows[pair_start] + 2]
            document = _Runs(words.hashes[word_start:word_end])
            for pair in range(pair_start, pair_end):
                parts = self.items.question_and_answer(items[pair])
                covered[pair] = [
                    document.cover(part, self.rule.ngram_words) for part in parts
                ]
                lengths[pair] = [len(part) for part in parts]
                is_quoted[pair] = self._is_quoted(document, *parts)

        required = np.minimum(lengths.sum(axis=1), self.rule.min_words)
        matched = covered.sum(axis=1) >= np.maximum(
            required, self.rule.min_overlap * lengths[:, 0]
        )
        matched |= is_quoted
        overlap = (covered / np.maximum(lengths, 1))[matched].T
        is_empty = (lengths == 0)[matched].T
        results = to_struct_array(
            item_id=self.ids.take(items[matched]),
            bm25=scores[matched].clip(max=1),
            question_overlap=pa.array(overlap[0], mask=is_empty[0]),
            answer_overlap=pa.array(overlap[1], mask=is_empty[1]),
        )
        return to_list_array(
            results, np.searchsorted(rows[matched], np.arange(len(texts) + 1))
        )

    def _is_quoted(
        self, document: "_Runs", question: np.ndarray, answer: np.ndarray
    ) -> bool:
        """Check for a long verbatim span of the item, or a full answer of at least `min_words`."""
        item = np.concatenate([question, answer])
        span_length = self.rule.long_run_words
        if len(item) >= span_length and document.cover(item, span_length):
            return True
        return (
            len(answer) >= self.rule.min_words
            and document.cover(answer, len(answer)) > 0
        )

    def _retrieve(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted candidate (text, item) pairs with the best score for each."""
        passage_offsets = lengths_to_offsets(-(-np.diff(words.bounds) // ENTRY_WORDS))
        word_to_row = offsets_to_row_indices(words.bounds)
        passage_to_row = offsets_to_row_indices(passage_offsets)
        pairs = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        for index, entry_to_item in self.shards:
            positions, terms = index.terms.find(words.hashes)
            rows = word_to_row[positions]
            stride = (positions - words.bounds[rows]) // ENTRY_WORDS
            # A word belongs to the passage that starts at its stride and to the previous passage.
            current = passage_offsets[rows] + stride
            passages = np.concatenate([current, current - (stride > 0)])
            hits = index.search(
                *distinct_pairs(passages, np.tile(terms, 2)), self.rule.min_score
            )
            pairs.append(
                passage_to_row[hits.queries] << 32 | entry_to_item[hits.entries]
            )
            scores.append(hits.scores)
        pairs = np.concatenate(pairs)
        scores = np.concatenate(scores)
        order = np.lexsort((-scores, pairs))
        best = order[find_run_starts(pairs[order])]
        return pairs[best] >> 32, pairs[best] & 0xFFFFFFFF, scores[best]


class _HashedItems:
    """Word hashes for a batch of benchmark items."""

    def __init__(self, questions: pa.Array, answers: pa.Array):
        self.parts = [
            tokenise_alphanumeric(texts)[:2] for texts in (questions, answers)
        ]

    def question_and_answer(self, item: int) -> list[np.ndarray]:
        return [
            hashes[offsets[item] : offsets[item + 1]] for hashes, offsets in self.parts
        ]

    def entries(self, item: int, rule: MatchRule) -> list[np.ndarray]:
        """Split an item into entries, separating question and answer if each could match alone."""
        parts = self.question_and_answer(item)
        if min(map(len, parts)) < rule.min_words:
            parts = [np.concatenate(parts)]
        splits = [
            np.array_split(part, -(-len(part) // ENTRY_WORDS))
            for part in parts
            if len(part)
        ]
        return [entry for part_entries in splits for entry in part_entries]


def _hash_entry_words(rule: MatchRule) -> Column:
    """Return the word hashes of each index entry built from `question` and `answer`."""

    @F.arrow_udf("array<array<bigint>>")
    def split_entries(questions: pa.Array, answers: pa.Array) -> pa.Array:
        items = _HashedItems(questions, answers)
        entries = [
            [entry.view(np.int64) for entry in items.entries(item, rule)]
            for item in range(len(questions))
        ]
        return pa.array(entries, pa.list_(pa.list_(pa.int64())))

    return split_entries.asNondeterministic()("question", "answer")


class _Runs:
    """A document's sorted n-gram hashes, computed lazily and cached per n-gram length."""

    def __init__(self, words: np.ndarray):
        self.words, self.by_length = words, {}

    def cover(self, item_words: np.ndarray, length: int) -> int:
        """Count the `item_words` covered by shared n-grams, capping `length` at the word count."""
        length = min(length, len(item_words))
        if not 0 < length <= len(self.words):
            return 0
        if length not in self.by_length:
            self.by_length[length] = np.sort(_hash_word_ngrams(self.words, length))
        doc_ngrams = self.by_length[length]
        item_ngrams = _hash_word_ngrams(item_words, length)
        is_shared = (
            doc_ngrams[np.searchsorted(doc_ngrams[:-1], item_ngrams)] == item_ngrams
        )
        return np.count_nonzero(np.convolve(is_shared, np.ones(length)))


def _hash_word_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    return hash_ngrams(words, np.array([0, len(words)]), length)[0]
