"""Process text batches as flat byte arrays, and hash their words and word n-grams to 64 bits."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gangway.functions.draws import mix64
from gangway.llm.arrays import lengths_to_offsets, concat_ranges

SPACE = ord(" ")
CHUNK_BYTES = 2**20

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Per-row overhead, which limits the number of rows in a chunk of very short texts.
_ROW_BYTES = 256


class Words(NamedTuple):
    """A tokenised batch: word hashes, per-text offsets into them, and each word's byte span."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def as_text(column: Column | str) -> Column:
    """Cast to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF in size-bounded chunks. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Catalyst does not rerun it for each filter on its result.
    return apply_in_chunks.asNondeterministic()(as_text(text))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield evenly sized row slices of about `chunk_bytes` each, without splitting any text.

    After the last slice, release unused Arrow memory that an idle worker would otherwise retain.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
    total = ends.max(initial=1)
    splits = (
        np.flatnonzero(
            np.diff((ends - 1) * max(1, round(total / chunk_bytes)) // total)
        )
        + 1
    )
    yield from (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def encode_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of the texts, each wrapped in `before` and `after`."""
    texts = texts.cast(pa.string())
    if before or after:
        texts = pc.binary_join_element_wise(before, texts, after, "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `encode_utf8`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space and U+0009 to U+000D."""
    return (data == SPACE) | (data - np.uint8(9) <= 4)


def drop_bytes(
    data: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return data[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def normalise_texts(
    texts: pa.Array, kept: str = "LMN"
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad the texts, replacing characters outside `kept` with spaces.

    `kept` lists the major Unicode categories to keep: by default letters, marks and numbers.
    """

    def is_allowed(character: str) -> bool:
        return unicodedata.category(character)[0] in kept

    def decode_char(code: int) -> str:
        return code.to_bytes(4, "little").rstrip(b"\0").decode()

    data, offsets = encode_utf8(pc.utf8_lower(texts), " ", " ")
    table = bytes(
        byte if byte > 127 or is_allowed(chr(byte)) else SPACE for byte in range(256)
    )
    data = np.frombuffer(
        bytearray(data).replace("ß".encode(), b"ss").translate(table), np.uint8
    )

    char_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    codes = sliding_uint64(data)[char_starts] & LOW_BYTE_MASKS[widths]
    excluded = [
        code for code in np.unique(codes).tolist() if not is_allowed(decode_char(code))
    ]
    is_excluded = np.isin(codes, excluded)
    data[concat_ranges(char_starts[is_excluded], widths[is_excluded])] = SPACE
    return data, offsets


def tokenise_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on whitespace."""
    return split_words(*encode_utf8(pc.ascii_lower(texts), after=" "))


def tokenise_alphanumeric(texts: pa.Array) -> Words:
    """Split into runs of letters and digits, ignoring case and surrounding punctuation."""
    return split_words(*normalise_texts(texts))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split on whitespace. Every text must end with a whitespace byte."""
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        _hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's word n-grams.

    A text with fewer than `n` words yields one n-gram of all of them, or none if it has no words.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    ngrams = hashes.copy()
    for shift in range(1, n):
        short_text_starts = offsets[:-1][(lengths > 0) & (lengths <= shift)]
        saved_hashes = ngrams[short_text_starts]
        ngrams[:-shift] = mix64(ngrams[:-shift]) + hashes[shift:]
        ngrams[short_text_starts] = saved_hashes
    return ngrams[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span eight bytes at a time; most words need a single step."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        steps = (lengths[long_spans] - 1) // 8
        positions = np.repeat(starts[long_spans], steps) + 8 * concat_ranges(1, steps)
        remaining = np.repeat(ends[long_spans], steps) - positions
        parts = mix64(
            (windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            ^ mix64(remaining)
        )
        hashes[long_spans] = mix64(
            hashes[long_spans] + np.add.reduceat(parts, lengths_to_offsets(steps)[:-1])
        )
    return hashes
