"""Document quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features produces a score, and ordered thresholds map it to
grades: P(grade > k-th grade) = sigmoid(score - threshold k). The features are a text's words and
stems, plus the relative frequencies of its token traits: shape, suffix, length and repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import mix64, top_bits
from gangway.llm.arrays import (
    offsets_to_row_indices,
    find_run_starts,
    sigmoid,
    to_struct_array,
)
from gangway.llm.frames import sample_texts
from gangway.llm.linear import SparseRows, minimise
from gangway.llm.text import (
    LOW_BYTE_MASKS,
    as_text,
    iter_chunk_slices,
    sliding_uint64,
    normalise_texts,
    map_texts,
    split_words,
    encode_utf8,
)

MAX_GRADES = 101

_PREDICTION_SCHEMA = "expected_grade double, tail_probability double"

# Words hash into the first range of feature slots, and token traits into the range after it.
_WORD_BITS, _TRAIT_BITS = 20, 16
_NUM_FEATURES = 2**_WORD_BITS + 2**_TRAIT_BITS

# Prefix length for stemming, which lets rare words share a weight with others of the same prefix.
_STEM_BYTES = 4

# A trait present in every token counts as this many words, so regularisation favours traits.
_TRAIT_SCALE = 4.0
_L2_PENALTY = 0.01

# Map letters, digits and non-ASCII bytes to their character class; other bytes map to themselves.
_BYTE_SHAPES = np.minimum(np.arange(256), 128)
for _first, _last in ("az", "AZ", "09"):
    _BYTE_SHAPES[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: grades in ascending order, thresholds between them, and non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        *,
        penalty: float = 1.0,
        sample_docs: int = 6_000,
        sample_bytes: int = 24 * 2**20,
        id_column: str = "doc_id",
        text_column: str = "text",
        grade_column: str = "grade",
    ) -> "QualityModel":
        """Fit on a sample of the rated documents, bounded by `sample_docs` and `sample_bytes`.

        `ratings` holds a document id and a numeric grade, where higher is better. Ratings without
        a finite grade or a matching document are dropped. Ratings are deduplicated by id and grade,
        so each distinct grade of a document counts once. `penalty` is the L1 penalty on the summed
        log loss.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), as_text(text_column).alias("text")
        )
        grades = ratings.select(
            F.col(id_column).alias("id"),
            F.col(grade_column).cast("double").alias("grade"),
        ).filter(F.abs("grade") < np.inf)
        rated_docs = texts.join(grades.distinct(), "id")
        sample = sample_texts(rated_docs, sample_docs, sample_bytes).toArrow()

        grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        if len(grades) > MAX_GRADES:
            raise ValueError(
                f"more than {MAX_GRADES} distinct grades; round the ratings"
            )
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
        texts = sample["text"].combine_chunks()
        features = SparseRows.stack(
            [extract_text_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        slots, features = _select_shared_features(features)
        thresholds, weights = fit_cumulative_link(features, len(slots), levels, penalty)
        return cls(grades, thresholds, slots[weights != 0], weights[weights != 0])

    def predict(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of `expected_grade` and `tail_probability`, P(grade >= `min_grade`).

        Null or blank texts get the lowest grade and zero probability. A model fitted on a single
        grade predicts it for all other texts, and a model fitted on no ratings returns null.
        """
        if not len(self.grades):
            return F.lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>")

        def predict_batch(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            weights = np.bincount(self.slots, self.weights, _NUM_FEATURES)
            cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
            probs = np.diff(
                sigmoid(cutpoints - features.times(weights)[:, None]), axis=1
            )
            is_blank = np.diff(features.bounds) == 0
            tail_prob = probs[:, self.grades >= min_grade].sum(axis=1).clip(max=1)
            return to_struct_array(
                expected_grade=np.where(
                    is_blank, self.grades[0], (probs * self.grades).sum(axis=1)
                ),
                tail_probability=np.where(is_blank, 0.0, tail_prob),
            )

        return map_texts(predict_batch, text, _PREDICTION_SCHEMA)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return a sparse row of hashed features for each text.

    Word and stem features are binary. Trait features are the scaled square root of the fraction of
    tokens that have the trait.
    """
    data, offsets = normalise_texts(texts)
    words = split_words(data, offsets)
    rows = offsets_to_row_indices(words.bounds)
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = mix64(
        sliding_uint64(data)[words.starts[is_long]] & LOW_BYTE_MASKS[_STEM_BYTES]
    )
    keys = [
        rows << 32 | top_bits(words.hashes, _WORD_BITS),
        rows[is_long] << 32 | top_bits(stems, _WORD_BITS),
    ]

    data, offsets = encode_utf8(texts, " ", " ")
    tokens = split_words(data, offsets)
    rows = offsets_to_row_indices(tokens.bounds)
    repeats = np.zeros(len(rows), np.int64)
    repeats[1:] = (tokens.hashes[1:] == tokens.hashes[:-1]) & (rows[1:] == rows[:-1])
    first_shape = _BYTE_SHAPES[data[tokens.starts]]
    last_shape = _BYTE_SHAPES[data[tokens.ends - 1]]
    traits = [
        first_shape << 8 | last_shape,
        _BYTE_SHAPES[data[tokens.ends - 2]] << 8 | last_shape,
        np.minimum(tokens.ends - tokens.starts, 24),
        repeats,
    ]
    for index, trait in enumerate(traits):
        keys.append(
            rows << 32
            | 2**_WORD_BITS + top_bits(mix64(trait << 2 | index), _TRAIT_BITS)
        )

    keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    rows = keys[run_starts] >> 32
    slots = keys[run_starts] & 0xFFFFFFFF
    frequencies = counts / np.diff(tokens.bounds)[rows]
    values = np.where(slots < 2**_WORD_BITS, 1.0, _TRAIT_SCALE * np.sqrt(frequencies))
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(row_offsets, slots.astype(np.int32), values.astype(np.float32))


def fit_cumulative_link(
    features: SparseRows, num_features: int, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. `levels` are zero-based.

    Each threshold is parameterised as the previous one plus an exponential, to keep them ordered.
    """
    num_thresholds = levels.max()

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate([params[:1], np.exp(params[1:num_thresholds].clip(max=20))])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        thresholds = unpack_thresholds(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        # Avoid cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        gap_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), 1e-300)[levels]
        loss = np.sum(
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )

        p_below = sigmoid(logit_below)
        p_above = sigmoid(logit_above)
        gap_term = 1 / gap_factor - 1
        cutpoint_grad = np.bincount(levels, p_below + gap_term, num_thresholds + 2)
        cutpoint_grad -= np.bincount(levels + 1, p_above + gap_term, num_thresholds + 2)
        gap_grad = np.cumsum(cutpoint_grad[num_thresholds:0:-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        weight_grad = (
            features.transposed_times(p_above - p_below, num_features)
            + _L2_PENALTY * weights
        )
        return loss + _L2_PENALTY / 2 * np.sum(weights**2), np.concatenate(
            [gap_grad, weight_grad]
        )

    l1 = np.concatenate([np.zeros(num_thresholds), np.full(num_features, penalty)])
    solution = minimise(objective, np.zeros(num_thresholds + num_features), l1)
    return unpack_thresholds(solution), solution[num_thresholds:]


def _select_shared_features(features: SparseRows) -> tuple[np.ndarray, SparseRows]:
    """Return the slots used by multiple rows, and the matrix reduced to them, reindexed from 0."""
    is_shared = np.bincount(features.columns, minlength=_NUM_FEATURES) > 1
    shared_indices = np.flatnonzero(is_shared[features.columns])
    columns = (np.cumsum(is_shared) - 1)[features.columns[shared_indices]]
    offsets = np.searchsorted(shared_indices, features.bounds)
    return np.flatnonzero(is_shared), SparseRows(
        offsets, columns, features.values[shared_indices]
    )
