"""Shared tokeniser utilities: vocabulary files, packed token ids and a cache of encoded words."""

import os
import struct
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token ids are packed into one binary value as little-endian unsigned 32-bit integers, the format
# that trainers read: `numpy.frombuffer(ids, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

_CACHE_ENTRY_BYTES = 130


def get_vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to `filename` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def token_count(packed_ids: Column | str) -> Column:
    """Return the number of token ids in each packed value."""
    return (F.length(packed_ids) / TOKEN_ID_BYTES).cast("long")


class TokenCache(dict):
    """Cache of packed token ids by word, cleared whenever its size exceeds `max_bytes`."""

    def __init__(self, max_bytes: int) -> None:
        super().__init__()
        self._bytes, self._max_bytes = 0, max_bytes

    def remember(self, word: str | bytes, packed_ids: bytes) -> bytes:
        """Cache and return the `packed_ids` for `word`."""
        self._bytes += len(word) + len(packed_ids) + _CACHE_ENTRY_BYTES
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        self[word] = packed_ids
        return packed_ids
