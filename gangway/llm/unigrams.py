"""An additively smoothed unigram model over the exact vocabulary, as a baseline for other models.

Texts are ASCII-lowercased and split on whitespace, and each gets one end-of-text token.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    to_struct_array,
)
from gangway.llm.frames import stored
from gangway.llm.text import is_whitespace, map_texts, decode_utf8, encode_utf8
from gangway.llm.vocabulary import (
    MAX_COMMON_WORDS,
    WORD_CHUNK_BYTES,
    collect_top_words,
    lookup_word_indices,
    count_words,
)

_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, gain double, uncommon array<string>"
)


@dataclass(frozen=True)
class UnigramModel:
    """A materialised table of `word` and `count`, with the total and distinct token counts."""

    counts: DataFrame
    total: int
    distinct: int
    smoothing: float

    @classmethod
    def fit(
        cls, docs: DataFrame, *, smoothing: float = 0.1, text_column: str = "text"
    ) -> "UnigramModel":
        """Fit the model by counting all tokens in `docs`. Null texts are treated as empty."""
        counts = stored(count_words(docs, text_column, tokens))
        total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total or 0, distinct, smoothing)

    def score(
        self,
        docs: DataFrame,
        *columns: Column | str,
        text_column: str = "text",
        common_words: int = MAX_COMMON_WORDS,
    ) -> DataFrame:
        """Return `columns`, then `n_tokens`, `n_known` and `base_score`, for each row of `docs`.

        The score sums log10((count + smoothing) / (total + smoothing * (distinct + 1))) over the
        tokens. `columns` may include other text scores, which are then computed in the same pass.
        """
        smoothing = self.smoothing
        top_words = collect_top_words(self.counts, common_words)
        vocabulary = top_words["word"]
        # Log-probability gain over an unseen token; the last entry handles lookup misses (-1).
        gains = np.append(np.log10(1 + top_words["count"].to_numpy() / smoothing), 0)

        def score_common_words(texts: pa.Array) -> pa.Array:
            token_lists = tokens(texts)
            words = token_lists.flatten()
            offsets = token_lists.offsets.to_numpy().astype(np.int64)
            indices = lookup_word_indices(vocabulary, words)
            missing = np.flatnonzero(indices < 0)
            missing_offsets = np.searchsorted(missing, offsets)
            return to_struct_array(
                n_tokens=np.diff(offsets),
                n_known=np.diff(offsets - missing_offsets),
                gain=np.bincount(
                    offsets_to_row_indices(offsets), gains[indices], len(texts)
                ),
                uncommon=to_list_array(words.take(missing), missing_offsets),
            )

        # Use large chunks, since each one requires a pass over the common words.
        common_scores = map_texts(
            score_common_words, text_column, _PARTIAL_SCORE_SCHEMA, 2 * WORD_CHUNK_BYTES
        )
        partial_scores = stored(
            docs.select(
                F.monotonically_increasing_id().alias("row_no"),
                common_scores.alias("common"),
                *([F.struct(*columns).alias("others")] if columns else []),
            )
        )
        uncommon_words = partial_scores.select(
            "row_no", F.explode("common.uncommon").alias("word")
        )
        gain = _deterministic_sum(F.log10(1 + F.col("count") / smoothing))
        uncommon_scores = (
            uncommon_words.join(self.counts, "word")
            .groupBy("row_no")
            .agg(F.count("*").alias("n_known"), gain.alias("gain"))
        )
        unseen_score = float(
            np.log10(smoothing / (self.total + smoothing * (self.distinct + 1)))
        )
        joined = partial_scores.join(uncommon_scores, "row_no", "left").fillna(
            0, ["n_known", "gain"]
        )
        common = F.col("common")
        return joined.select(
            *(["others.*"] if columns else []),
            common.n_tokens.alias("n_tokens"),
            (common.n_known + F.col("n_known")).alias("n_known"),
            (common.n_tokens * unseen_score + common.gain + F.col("gain")).alias(
                "base_score"
            ),
        )


def tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the end-of-text token."""
    data, offsets = encode_utf8(pc.ascii_lower(texts), after=" ")
    is_space = is_whitespace(data)
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    word_offsets = np.searchsorted(boundaries[::2], offsets)
    lengths = np.insert(boundaries[1::2] - boundaries[::2], word_offsets[1:], 0)
    words = decode_utf8(data[~is_space], lengths_to_offsets(lengths))
    return to_list_array(words, word_offsets + np.arange(len(offsets)))


def _deterministic_sum(values: Column) -> Column:
    """Sum values below 2048 independently of row order, so identical texts get identical scores.

    Sums the high and low halves of a fixed-point value, which is much cheaper than using decimals.
    """
    fixed_point = (values * 2.0**52).cast("bigint")
    high = F.sum(F.shiftright(fixed_point, 28))
    low = F.sum(fixed_point.bitwiseAND(2**28 - 1))
    return (high * 2.0**28 + low) / 2.0**52
