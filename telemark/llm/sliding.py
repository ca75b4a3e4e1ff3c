"""Sliding-window hashes and minima, computed in a logarithmic number of array passes."""

from collections.abc import Callable

import numpy as np

CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    hashes = left * GOLDEN_RATIO_64
    hashes += right
    hashes ^= hashes >> 32
    hashes *= _MIX_MULTIPLIER_1
    return hashes


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: CombineFn
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def find_minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimiser of each sliding window of `width` hashes.

    Identical windows select the same relative position.
    """
    indexed_hashes = (hashes & ~LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    return (
        reduce_sliding_windows(indexed_hashes, width, np.minimum) & LOW_32_BITS_MASK
    ).view(np.int64)
