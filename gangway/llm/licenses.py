"""Licence detection: classify every paragraph, then confirm the prediction against a template.

The classifier is a multinomial logistic regression on word 1- to 3-grams. Each family is trained
on perturbed templates embedded in prose from the corpus. The `unknown` class is trained on that
prose, template fragments, shuffled templates and hard negatives. The model is then calibrated by
fitting a temperature and an `unknown` bias on held-out examples.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import mix64
from gangway.llm.arrays import (
    HashIndex,
    distinct,
    distinct_pairs,
    to_list_array,
    offsets_to_row_indices,
    softmax,
    to_struct_array,
)
from gangway.llm.frames import sample_texts
from gangway.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from gangway.llm.linear import SparseRows, minimise
from gangway.llm.text import (
    as_text,
    tokenise_alphanumeric,
    map_texts,
    decode_utf8,
    encode_utf8,
)

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = (
    "array<struct<paragraph_no: bigint, family: string, probability: double, "
    "template_share: double, confirmed: boolean, paragraph: string>>"
)

# A paragraph ends at a blank line or a line that ends a sentence; other newlines are line wrapping.
_PARAGRAPH_END = re.compile(rb"\n(?:[ \t\r]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))\s*")

_MAX_NGRAM_SIZE = 3
_EXAMPLES_PER_TEMPLATE = 40
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class LicenseScanner:
    """Licence classifier whose only features are the template n-grams. Class 0 is `unknown`."""

    classes: list[str]
    vocabulary: HashIndex
    templates: np.ndarray
    template_classes: np.ndarray
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        *,
        sample_docs: int = 300,
        sample_bytes: int = 2**20,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LicenseScanner":
        """Train on the families in `templates`, with a bounded sample of `docs` as background text.

        Sampled paragraphs that resemble a template are excluded. `docs` may be empty.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), as_text(text_column).alias("text")
        )
        sample = (
            sample_texts(texts, sample_docs, sample_bytes).toArrow().sort_by("draw")
        )
        prose = split_paragraphs(sample["text"].combine_chunks()).flatten()

        labelled = [
            (text, 1 + i)
            for i, family in enumerate(templates.values())
            for text in family
        ]
        notices = pa.array([text for text, _ in labelled])
        vocabulary = HashIndex(
            np.concatenate([hashes for _, hashes in _iter_ngrams(notices)])
        )
        scanner = cls(
            classes=[UNKNOWN, *templates],
            vocabulary=vocabulary,
            templates=_to_dense(
                _extract_features(notices, vocabulary), len(vocabulary)
            ),
            template_classes=np.array([label for _, label in labelled]),
        )
        is_negative = (
            scanner._template_shares(_extract_features(prose, vocabulary)).max(axis=1)
            < 0.4
        )
        prose = [text.split() for text in prose.filter(is_negative).to_pylist()] or [[]]

        def build_dataset(seed: int) -> tuple[SparseRows, np.ndarray]:
            texts, labels = zip(
                *_generate_examples(labelled, prose, random.Random(seed))
            )
            return _extract_features(pa.array(texts), vocabulary), np.array(labels)

        weights, intercepts = _fit_softmax(*build_dataset(0), len(vocabulary))
        scanner = replace(scanner, weights=weights, intercepts=intercepts)
        return scanner._calibrated(*build_dataset(1))

    def scan(
        self,
        text: Column | str,
        min_probability: float = 0.5,
        min_template_share: float = 0.6,
    ) -> Column:
        """Return an array of findings for paragraphs where 1 - P(`unknown`) >= `min_probability`.

        Each has its `paragraph_no`, most likely `family`, that family's `probability`, and the
        `paragraph` text. It is `confirmed` if it contains at least `min_template_share` of the
        n-grams of one of the family's templates. Null and empty texts return an empty array.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            by_text = split_paragraphs(texts)
            paragraphs = by_text.flatten()
            offsets = by_text.offsets.to_numpy()
            probs = softmax(
                self._scores(_extract_features(paragraphs, self.vocabulary))
            )
            hits = np.flatnonzero(1 - probs[:, 0] >= min_probability)
            labels = 1 + probs[hits, 1:].argmax(axis=1)
            paragraphs = paragraphs.take(hits)
            overlaps = self._template_shares(
                _extract_features(paragraphs, self.vocabulary)
            )
            best_overlap = (overlaps * (self.template_classes == labels[:, None])).max(
                axis=1
            )
            findings = to_struct_array(
                paragraph_no=hits - offsets[offsets_to_row_indices(offsets)[hits]],
                family=pa.array(self.classes).take(labels),
                probability=probs[hits, labels],
                template_share=best_overlap,
                confirmed=best_overlap >= min_template_share,
                paragraph=paragraphs,
            )
            return to_list_array(findings, np.searchsorted(hits, offsets))

        return map_texts(scan_batch, text, _FINDINGS_SCHEMA)

    def _scores(self, features: SparseRows) -> np.ndarray:
        return (
            np.column_stack([features.times(w) for w in self.weights]) + self.intercepts
        )

    def _template_shares(self, features: SparseRows) -> np.ndarray:
        return np.column_stack(
            [features.times(vector) / vector.sum() for vector in self.templates]
        )

    def _calibrated(self, features: SparseRows, labels: np.ndarray) -> "LicenseScanner":
        logits = self._scores(features)
        is_unknown = np.arange(len(self.classes)) == 0

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _log_loss(
                params[0] * logits + params[1] * is_unknown, labels
            )
            # Weakly regularise towards the identity to keep the scale finite on separable data.
            deviation = params - [1, 0]
            grad = np.array([np.sum(errors * logits), np.sum(errors[:, 0])])
            return loss + np.sum(deviation**2) / 2, grad + deviation

        scale, bias = minimise(objective, np.array([1.0, 0.0]))
        intercepts = scale * self.intercepts + bias * is_unknown
        return replace(self, weights=scale * self.weights, intercepts=intercepts)


def get_confirmed_families(findings: Column | str) -> Column:
    """Return the sorted, distinct licence families of the confirmed findings."""
    confirmed = F.filter(findings, lambda finding: finding.confirmed)
    return F.array_sort(F.array_distinct(confirmed.family))


def split_paragraphs(texts: pa.Array) -> pa.ListArray:
    """Split each text into paragraphs, preserving trailing whitespace."""
    data, offsets = encode_utf8(texts)
    content = data.tobytes()
    ends = [
        match.end()
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        for match in _PARAGRAPH_END.finditer(content, start, end)
    ]
    split_offsets = distinct(np.concatenate([offsets, np.array(ends, np.int64)]))
    return to_list_array(
        decode_utf8(data, split_offsets), np.searchsorted(split_offsets, offsets)
    )


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams, one n-gram size at a time."""
    words = tokenise_alphanumeric(texts)
    rows = offsets_to_row_indices(words.bounds)
    hashes = words.hashes
    yield rows, hashes
    for shift in range(1, _MAX_NGRAM_SIZE):
        hashes = mix64(hashes[:-1]) + words.hashes[shift:]
        same_row = rows[:-shift] == rows[shift:]
        yield rows[shift:][same_row], hashes[same_row]


def _extract_features(texts: pa.Array, vocabulary: HashIndex) -> SparseRows:
    matches = [(rows, *vocabulary.find(hashes)) for rows, hashes in _iter_ngrams(texts)]
    rows, columns = distinct_pairs(
        np.concatenate([rows[positions] for rows, positions, _ in matches]),
        np.concatenate([columns for _, _, columns in matches]),
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, columns, np.ones(len(columns)))


def _to_dense(features: SparseRows, num_features: int) -> np.ndarray:
    matrix = np.zeros((len(features.bounds) - 1, num_features), np.float32)
    matrix[offsets_to_row_indices(features.bounds), features.columns] = features.values
    return matrix


def _generate_examples(
    templates: list[tuple[str, int]], prose: list[list[str]], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield synthetic labelled paragraphs. Positives retain words specific to few families."""
    tokenised = [(re.findall(r"\w+", text.lower()), label) for text, label in templates]
    families = {
        w: {n for tokens, n in tokenised if w in tokens}
        for words, _ in tokenised
        for w in words
    }

    def embed_in_prose(words: list[str]) -> str:
        before, after = (
            rng.choice(prose)[: rng.choice([0, 0, 10, 100])] for _ in range(2)
        )
        return " ".join(before + words + after)

    for words, label in tokenised * _EXAMPLES_PER_TEMPLATE:
        noise_rate = rng.choice([0, 0.1, 0.2]) if len(words) > 4 else 0
        mask = [len(families[word]) > 2 and rng.random() < noise_rate for word in words]
        perturbed = [
            rng.choice(["", "x"]) if masked else word
            for word, masked in zip(words, mask)
        ]
        yield embed_in_prose(perturbed), label

        start = rng.randrange(len(words))
        fragment = words[start : start + rng.randint(1, max(2, len(words) // 4))]
        shuffled = [
            token for word in rng.sample(words, len(words)) for token in (word, "x")
        ]
        hard_negative = rng.choice(HARD_NEGATIVES).split()
        background = rng.choice(prose)[:500]
        yield embed_in_prose(
            rng.choice([fragment, shuffled, hard_negative, background])
        ), 0


def _fit_softmax(
    features: SparseRows, labels: np.ndarray, dim: int
) -> tuple[np.ndarray, ...]:
    """Fit L2-regularised softmax regression and return the per-class weights and intercepts."""
    num_classes = labels.max() + 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        intercepts = params[:num_classes]
        weights = params[num_classes:].reshape(num_classes, dim)
        logits = np.column_stack([features.times(w) for w in weights]) + intercepts
        loss, errors = _log_loss(logits, labels)
        grad = [
            features.transposed_times(error, dim) for error in errors.T
        ] + _L2_PENALTY * weights
        return loss + _L2_PENALTY / 2 * np.sum(weights**2), np.append(
            errors.sum(axis=0), grad
        )

    solution = minimise(objective, np.zeros(num_classes * (dim + 1)), tolerance=1e-4)
    return solution[num_classes:].reshape(num_classes, dim), solution[:num_classes]


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy loss and its gradient with respect to the logits."""
    probs = softmax(logits)
    label_index = (np.arange(len(labels)), labels)
    loss = -np.sum(np.log(np.maximum(probs[label_index], 1e-300)))
    probs[label_index] -= 1
    return loss, probs
