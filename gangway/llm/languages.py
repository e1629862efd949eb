"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text (its
exemplar). Encoding a phrase takes about log2(reference length) bits, so the phrase count scaled by
that cost estimates the text's cross entropy. The language with the lowest cost is predicted.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.llm.arrays import segments, softmax, to_struct_array
from gangway.llm.frames import sample_texts
from gangway.llm.suffix_automaton import SuffixAutomaton
from gangway.llm.text import SPACE, as_text, drop_bytes, normalise_texts, map_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang string, score double, match_length double"
_AUTOMATON_SCHEMA = "lang string, length int, sources array<int>, symbols array<int>, targets array<int>"

# Parsing restarts at each segment boundary, so that long texts are also parsed in parallel.
_SEGMENT_BYTES = 512
_CHUNK_BYTES = 8 * 2**20
_EXCERPT_WORDS = 32


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    automata: list[SuffixAutomaton]
    exemplar_lengths: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        exemplar_bytes: int = 2**17,
        sample_docs: int = 500,
        id_column: str = "doc_id",
        text_column: str = "text",
        language_column: str = "lang",
    ) -> "LanguageIdentifier":
        """Build one suffix automaton per language, each in a separate task.

        A language's reference text has at most `exemplar_bytes` of excerpts from a sample of at
        most `sample_docs` documents. Rows with a null language or no letters are skipped, and
        duplicate texts count once.
        """
        labelled = docs.select(
            F.col(id_column).alias("id"),
            as_text(text_column).alias("text"),
            F.col(language_column).cast("string").alias("lang"),
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))

        def build(sample: pa.Table) -> pa.Table:
            reference = _build_reference_text(
                sample["text"].combine_chunks(), exemplar_bytes
            )
            edges = SuffixAutomaton.of(reference)._asdict()
            row = {
                "lang": sample["lang"][:1],
                "length": pa.array([len(reference)], pa.int32()),
            }
            return pa.table(row | {name: [values] for name, values in edges.items()})

        sample = sample_texts(labelled, sample_docs, 16 * exemplar_bytes, by="lang")
        models = (
            sample.groupBy("lang")
            .applyInArrow(build, _AUTOMATON_SCHEMA)
            .toArrow()
            .sort_by("lang")
        )
        edges = zip(*(models[name] for name in SuffixAutomaton._fields))
        automata = [
            SuffixAutomaton(*(field.values.to_numpy() for field in row))
            for row in edges
        ]
        return cls(models["lang"].to_pylist(), automata, models["length"].to_numpy())

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang`, `score` and `match_length`, using all letters in the text.

        `score` is the predicted language's probability among the fitted languages; ties are broken
        by language name. `match_length` is the mean phrase length in bytes, which is close to 1
        for text in an unseen language. The result is `und` and zeros if the text is null or has
        no letters, or if no language was fitted.
        """
        return map_texts(self._predict, text, _PREDICTION_SCHEMA, _CHUNK_BYTES)

    def _predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            zeros = np.zeros(len(texts))
            unknown = pa.repeat(UNDETERMINED, len(texts))
            return to_struct_array(lang=unknown, score=zeros, match_length=zeros)

        letters, offsets = _normalise_letters(texts)
        steps, rows = segments(letters, offsets, _SEGMENT_BYTES)
        phrase_counts = np.column_stack(
            [
                np.bincount(rows, model.count_phrases(steps), len(texts))
                for model in self.automata
            ]
        )
        # A phrase is encoded as either a position in the reference text or one of 256 byte values.
        costs = phrase_counts * np.log(self.exemplar_lengths + 256)
        predicted = costs.argmin(axis=1)
        match_length = (
            np.diff(offsets) / phrase_counts[np.arange(len(texts)), predicted]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return to_struct_array(
            lang=pc.if_else(
                has_letter, pa.array(self.languages).take(predicted), UNDETERMINED
            ),
            score=pc.if_else(has_letter, softmax(-costs).max(axis=1), 0.0),
            match_length=pc.if_else(has_letter, match_length, 0.0),
        )


def _normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case alphabetic words, separated and padded by single spaces."""
    data, offsets = normalise_texts(texts, kept="LM")
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets[:-1]] = False
    return drop_bytes(data, offsets, is_extra_space)


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct excerpts in hash order, so that no single document dominates."""
    data, offsets = _normalise_letters(texts)
    excerpts = {
        b" ".join(words[start : start + _EXCERPT_WORDS])
        for words in (text.tobytes().split() for text in np.split(data, offsets[1:-1]))
        for start in range(0, len(words), _EXCERPT_WORDS)
    }
    shuffled = sorted(excerpts, key=lambda excerpt: (zlib.crc32(excerpt), excerpt))
    return b" ".join([b"", *shuffled, b""])[:max_bytes]
