"""Vectorized word tokenization and shingling for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from telemark.llm.batches import (
    from_flat_buffer,
    to_flat_buffer,
    bounds_to_group_ids,
    find_run_bounds,
)
from telemark.llm.sliding import CombineFn, hash_pairs, reduce_sliding_windows


def build_byte_class_table(*char_groups: str) -> bytes:
    """Map bytes to classes: 0 for ASCII whitespace, 2 and up for `char_groups`, 1 otherwise."""
    classes = {
        ord(char): class_id
        for class_id, chars in enumerate(char_groups, 2)
        for char in chars
    }
    classes |= dict.fromkeys(string.whitespace.encode(), 0)
    return bytes(classes.get(byte, 1) for byte in range(256))


_WHITESPACE_CLASS_TABLE = build_byte_class_table()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, stored in flat arrays."""

    vocabulary: np.ndarray
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    starts: np.ndarray
    ends: np.ndarray
    """Each word's start and end byte offsets in the concatenated texts."""
    bounds: np.ndarray
    """Text i contains the words at indices `[bounds[i], bounds[i + 1])`."""

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        class_table: bytes = _WHITESPACE_CLASS_TABLE,
    ) -> "Words":
        """Tokenize `texts` into runs of bytes of the same class, dropping whitespace."""
        data, text_bounds = to_flat_buffer(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        run_bounds = find_run_bounds(byte_classes, text_bounds)
        word_indices = np.flatnonzero(byte_classes[run_bounds[:-1]])
        encoded = (
            from_flat_buffer(data, run_bounds).take(word_indices).dictionary_encode()
        )
        starts = run_bounds[word_indices]
        return cls(
            vocabulary=encoded.dictionary.to_numpy(zero_copy_only=False),
            codes=encoded.indices.to_numpy(),
            starts=starts,
            ends=run_bounds[word_indices + 1],
            bounds=np.searchsorted(starts, text_bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return np.fromiter(map(xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]


def build_shingles(
    words: np.ndarray, bounds: np.ndarray, width: int, combine: CombineFn = hash_pairs
) -> tuple[np.ndarray, np.ndarray]:
    """Return one value per shingle of `width` words, and the bounds of each text's shingles.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    word_counts = np.diff(bounds)
    padded = np.zeros(len(words) + len(bounds) * width, words.dtype)
    padded[np.arange(len(words)) + bounds_to_group_ids(bounds) * width] = words
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_bounds = np.concatenate([[0], np.cumsum(shingle_counts)])
    shifts = bounds[:-1] + np.arange(len(word_counts)) * width - shingle_bounds[:-1]
    return (
        reduce_sliding_windows(padded, width, combine)[
            np.arange(shingle_bounds[-1]) + np.repeat(shifts, shingle_counts)
        ],
        shingle_bounds,
    )


def build_hashed_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    return _split_into_sets(*build_shingles(words.hashes(), words.bounds, width))


def build_exact_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as compact, collision-free integer IDs."""

    def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pd.factorize((left << 32) | right)[0]

    return _split_into_sets(
        *build_shingles(
            words.codes.astype(np.int64) + 1, words.bounds, width, factorize_pairs
        )
    )


def _split_into_sets(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    for segment in np.split(values, bounds[1:-1]):
        segment.sort()
    run_starts = find_run_bounds(values, bounds)[:-1]
    return np.split(values[run_starts], np.searchsorted(run_starts, bounds[1:-1]))
