"""Compute shingle sets and one-permutation MinHash signatures for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from gangway.functions.draws import mix64, top_bits
from gangway.llm.arrays import offsets_to_row_indices
from gangway.llm.text import hash_ngrams, tokenise_whitespace

_BIN_BITS = 8
BINS = 2**_BIN_BITS

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with their row offsets."""
    words = tokenise_whitespace(texts)
    shingles, offsets = hash_ngrams(words.hashes, words.bounds, shingle_words)
    shingles = mix64(shingles).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash signature of `BINS` values for each shingle set.

    Two sets agree in a bin with probability equal to their Jaccard similarity. Each shingle is
    hashed once and binned by its top bits (Li, Owen and Zhang, 2012). An empty bin probes the
    others in its own random order and copies the first non-empty one, which is the optimal
    densification of Shrivastava (2017).
    """
    hashes = shingles.view(np.uint64)
    minima = np.full((len(offsets) - 1) * BINS, _EMPTY_BIN)
    np.minimum.at(
        minima,
        offsets_to_row_indices(offsets) * BINS + top_bits(hashes, _BIN_BITS),
        hashes,
    )

    dense = minima.copy()
    empty = np.flatnonzero(
        (minima == _EMPTY_BIN) & np.repeat(np.diff(offsets) > 0, BINS)
    )
    for probe_bins in (
        mix64(np.arange(BINS * BINS)).reshape(BINS, BINS).argsort(axis=1).T
    ):
        if not len(empty):
            break
        bin_indices = empty % BINS
        dense[empty] = minima[empty - bin_indices + probe_bins[bin_indices]]
        empty = empty[dense[empty] == _EMPTY_BIN]
    return dense.reshape(-1, BINS)


def choose_rows_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate <= `miss_rate` at `similarity`."""
    band_sizes = range(1, BINS + 1)
    return max(
        (r for r in band_sizes if (1 - similarity**r) ** (BINS // r) <= miss_rate),
        default=1,
    )


def compute_lsh_buckets(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket per signature and band, hashed from the band's index and values."""
    num_bands = BINS // rows_per_band
    bin_hashes = mix64(signatures ^ mix64(np.arange(BINS)))[
        :, : num_bands * rows_per_band
    ]
    return bin_hashes.reshape(-1, num_bands, rows_per_band).sum(axis=2).view(np.int64)
