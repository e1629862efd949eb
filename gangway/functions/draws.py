"""Deterministic hash-based random sampling that gives the same results in any task."""

from statistics import NormalDist

import numpy as np

_LEVEL_BITS = 12
_LEVELS = (np.arange(2**_LEVEL_BITS) + 0.5) / 2**_LEVEL_BITS
_NORMAL_QUANTILES = np.array(
    [NormalDist().inv_cdf(level) for level in _LEVELS], np.float32
)
_POISSON_QUANTILES = np.array(
    [
        np.searchsorted(
            np.cumprod([np.exp(-mean), *mean / np.arange(1, 64)]).cumsum(), _LEVELS
        )
        for mean in range(16)
    ],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each hash's high bits as an index into a table of size `2 ** num_bits`."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def sample_poisson(means: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Draw Poisson samples for integer `means` by inverse CDF, using hashes as uniform draws.

    Small means use a lookup table; larger ones use the Cornish-Fisher expansion.
    """
    levels = top_bits(hashes, _LEVEL_BITS)
    is_large = means >= len(_POISSON_QUANTILES)
    samples = _POISSON_QUANTILES.take(
        means << _LEVEL_BITS | levels, mode="clip"
    ).astype(np.int64)
    z = _NORMAL_QUANTILES[levels[is_large]]
    std = np.sqrt(means[is_large])
    samples[is_large] = (
        means[is_large] + std * z + (z**2 + 2) / 6 - (z**3 + 2 * z) / (72 * std)
    )
    return samples
