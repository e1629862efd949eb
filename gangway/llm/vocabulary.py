"""Corpus word counts, and a bounded set of the most frequent words that fits in task memory.

A vocabulary grows with its corpus, so it cannot be broadcast, and a plain join on words is heavily
skewed. Operators therefore look up the most frequent words map-side and join only the rest, where
no join key can account for more than a tiny fraction of the rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.llm.text import as_text, iter_chunk_slices

MAX_COMMON_WORDS = 2**19
WORD_CHUNK_BYTES = 4 * 2**20

_MAX_COMMON_WORD_BYTES = 64


def count_words(
    docs: DataFrame, text_column: str, tokenise: Callable[[pa.Array], pa.ListArray]
) -> DataFrame:
    """Return each `word` and its `count` across all texts, using `tokenise` to split them."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[0], 2 * WORD_CHUNK_BYTES):
                counts = pc.value_counts(tokenise(batch[0][chunk]).flatten())
                yield pa.record_batch(counts.flatten(), ["word", "count"])

    partial_counts = docs.select(as_text(text_column)).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def collect_top_words(vocabulary: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect the rows of up to `limit` short words, all more frequent than any omitted short word."""
    short_words = vocabulary.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        short_words.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    )
    num_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, side="right"
    )
    top_words = short_words.filter(
        bucket >= histogram[num_buckets - 1][0] if num_buckets else F.lit(False)
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in top_words.columns],
        top_words.column_names,
    )


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is missing.

    The hash table is built from the distinct `words`, a much smaller set than the vocabulary.
    """
    encoded = words.dictionary_encode()
    dictionary_indices = (
        pc.index_in(vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    vocabulary_indices = np.full(len(encoded.dictionary) + 1, -1, np.int32)
    vocabulary_indices[dictionary_indices] = np.arange(len(vocabulary), dtype=np.int32)
    return vocabulary_indices[encoded.indices.to_numpy()]
