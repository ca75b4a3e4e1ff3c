"""Tokenise documents and split them into pieces that fit a training sequence."""

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemark.llm.batches import (
    Columns,
    from_flat_buffer,
    to_flat_buffer,
    map_batches,
    bounds_to_group_ids,
)
from telemark.llm.corpus import texts
from telemark.llm.tokens import (
    TOKEN_ID_BYTES,
    TOKEN_ID_DTYPE,
    TokenCache,
    pack_ids,
    token_count,
)
from telemark.llm.words import Words
from telemark.session import repartition_small_input

_SEPARATOR = "~"
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 160 * 2**20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: os.PathLike | str,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Each row has `doc_id`, a zero-based `piece` index, the `start` offset in the document, `length`
    and packed `ids`. An empty text yields one piece containing only `end_id`. `tokenizer_file` is
    in the `tokenizers` library's format and need not exist on the executors. The tokenizer must
    discard whitespace, so that each distinct word is encoded only once. See `telemark.llm` for how
    malformed rows are handled.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _load_encoder(definition).drops_white_space():
        raise ValueError(
            f"{tokenizer_file} keeps white space, so it can't encode word by word"
        )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        packed, word_bounds = to_flat_buffer(
            _load_encoder(definition).ids(words.vocabulary).take(words.codes)
        )
        doc_bounds = word_bounds[words.bounds] // TOKEN_ID_BYTES
        ids = np.insert(packed.view(TOKEN_ID_DTYPE), doc_bounds[1:], end_id)
        doc_bounds += np.arange(len(doc_bounds))
        piece_bounds = np.concatenate(
            [[0], np.cumsum(-(-np.diff(doc_bounds) // capacity))]
        )
        row_indices = bounds_to_group_ids(piece_bounds)
        piece_ids = np.arange(len(row_indices)) - piece_bounds[row_indices]
        offsets = np.append(doc_bounds[row_indices] + piece_ids * capacity, len(ids))
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_ids,
            "ids": from_flat_buffer(ids, offsets),
        }

    pieces = map_batches(
        repartition_small_input(texts(docs)),
        tokenize_batch,
        "doc_id long, piece int, ids binary",
    )
    start = F.col("piece").cast("long") * capacity
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


class _WordEncoder:
    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode(_SEPARATOR)
        self._memo = TokenCache(_MAX_CACHE_BYTES)

    def drops_white_space(self) -> bool:
        return self._encode(" one \n\ttwo ") == self._encode("one") + self._encode(
            "two"
        )

    def ids(self, words: np.ndarray) -> pa.Array:
        """Return the packed token ids of each word, encoding only cache misses."""
        encoded = list(map(self._memo.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._encode_each(words[indices]), strict=True
            ):
                encoded[index] = self._memo.remember(words[index], ids)
        return pa.array(encoded, pa.large_binary())

    def _encode_each(self, words: np.ndarray) -> list[bytes]:
        """Encode words in one call, or individually if any of them yields the separator token."""
        ids = np.array(
            self._encode(f" {_SEPARATOR} ".encode().join(words).decode()),
            TOKEN_ID_DTYPE,
        )
        separator_indices = np.flatnonzero(np.isin(ids, self._separator)).tolist()
        if len(separator_indices) != len(words) - 1:
            return [pack_ids(self._encode(word.decode())) for word in words]
        return [
            ids[index + 1 : end].tobytes()
            for index, end in pairwise([-1, *separator_indices, len(ids)])
        ]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _WordEncoder:
    return _WordEncoder(definition)
