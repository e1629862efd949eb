"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array.

Throughout, `offsets` holds the start index of each row, followed by the total length.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gangway.functions.draws import top_bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values; sorting integers is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative 31-bit integers."""
    packed = distinct(rows.astype(np.int64) << 32 | values)
    return packed >> 32, packed & 0xFFFFFFFF


def segments(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Split rows into segments of up to `width` to vectorise a sequential scan across them.

    Returns the values at each step and each segment's row index. Segments are sorted longest
    first, so those still active at any step form a prefix.
    """
    segment_counts = -(-np.diff(offsets) // width)
    row_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
    starts = offsets[row_indices] + width * concat_ranges(0, segment_counts)
    lengths = np.minimum(width, offsets[row_indices + 1] - starts)
    order = np.argsort(-lengths, kind="stable")
    # Pad with an extra column to avoid a power-of-two stride, which would slow the transpose.
    padded = np.concatenate([values, np.zeros(width + 1, values.dtype)])
    by_step = np.ascontiguousarray(
        sliding_window_view(padded, width + 1)[starts[order]].T
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [step[:count] for step, count in zip(by_step, active_counts)], row_indices[
        order
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column, which must have no nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


class HashIndex:
    """Map a fixed set of hashes to dense ids. High bits resolve most lookups without a search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = distinct(hashes)
        self.bits = len(self.keys).bit_length() + 4
        slots = top_bits(self.keys, self.bits)
        slot_starts = find_run_starts(slots)
        self.first_in_slot = np.full(1 << self.bits, -1, np.int32)
        self.first_in_slot[slots[slot_starts]] = slot_starts

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and ids of the `hashes` present in the index."""
        key_ids = self.first_in_slot[top_bits(hashes, self.bits)]
        positions = np.flatnonzero(key_ids >= 0)
        key_ids = key_ids[positions]
        hashes = hashes[positions]
        collisions = np.flatnonzero(self.keys[key_ids] != hashes)
        key_ids[collisions] = np.searchsorted(self.keys[:-1], hashes[collisions])
        found = self.keys[key_ids] == hashes
        return positions[found], key_ids[found]
