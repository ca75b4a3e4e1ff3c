"""Byte-level BPE encoding and decoding, with long documents encoded in parallel.

Each text is split into overlapping chunks, which are pre-tokenised independently. A chunk may start
in the middle of a pre-token, but its boundaries quickly realign with those of the previous chunk.
The first boundary they share in the overlap is a split point (the `seam` column), and the pieces
between split points are encoded independently. If a pre-token spans the whole overlap, there is no
split point and the piece extends into the next chunk.
"""

import base64
from functools import lru_cache
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.batches import Columns, from_flat_buffer, to_flat_buffer, map_batches
from telemark.llm.corpus import texts
from telemark.llm.expressions import bind, to_code_points, slice_code_points
from telemark.llm.tokens import TOKEN_ID_BYTES, TOKEN_ID_DTYPE, TokenCache, pack_ids
from telemark.session import repartition_small_input

# The pre-tokenisation pattern that byte-level rank files are trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_pre_tokenize = regex.compile(SPLIT_PATTERN).findall

# Only boundaries within this many characters of a chunk's edge can be chunking artefacts.
_BOUNDARY_MARGIN = 3
# Encoding a pre-token is cheap, so only frequent ones are worth caching on each worker.
_MAX_CACHE_BYTES = 24 * 2**20


def encode(
    docs_df: DataFrame,
    ranks_file: PathLike | str,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Encode each document as packed token `ids`, identical to encoding it without chunking.

    `ranks_file` is in tiktoken format and is only read on the driver. No special tokens are used,
    and empty text produces no ids. Texts that fit in one chunk skip the chunk alignment shuffles.
    See `telemark.llm` for null and duplicate handling.
    """
    if not _BOUNDARY_MARGIN < overlap <= chunk_chars:
        raise ValueError(
            f"overlap must be over {_BOUNDARY_MARGIN} and at most chunk_chars"
        )
    ranks_text = Path(ranks_file).read_bytes()
    corpus_df = texts(docs_df)
    is_long = F.length("text") > chunk_chars
    short_docs_df = repartition_small_input(corpus_df.filter(~is_long)).withColumn(
        "piece", F.lit(0)
    )
    chunks_df = _split_into_chunks(corpus_df.filter(is_long), chunk_chars, overlap)
    pieces_df = _align_chunks(
        chunks_df, _find_token_boundaries(chunks_df, chunk_chars, overlap), chunk_chars
    )
    encoded_long_df = (
        _encode_pieces(pieces_df, ranks_text)
        .groupBy("doc_id")
        .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids"))
    )
    return (
        _encode_pieces(short_docs_df, ranks_text)
        .drop("piece")
        .unionByName(encoded_long_df)
    )


def decode(encoded_df: DataFrame, ranks_file: PathLike | str) -> DataFrame:
    """Return `doc_id`, `ids` and the concatenated token bytes as `decoded` (empty for null ids).

    The result is binary, since a token sequence may end inside a multi-byte character.
    """
    ranks_text = Path(ranks_file).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        packed_ids, row_offsets = to_flat_buffer(batch["ids"])
        token_bytes, token_offsets = to_flat_buffer(
            _load_vocabulary(ranks_text).tokens.take(packed_ids.view(TOKEN_ID_DTYPE))
        )
        decoded = from_flat_buffer(
            token_bytes, token_offsets[row_offsets // TOKEN_ID_BYTES]
        )
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    ids_df = encoded_df.select("doc_id", "ids")
    return map_batches(ids_df, decode_batch, "doc_id long, ids binary, decoded binary")


def _split_into_chunks(
    corpus_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = bind(
        to_code_points(F.col("text")),
        lambda code_points: F.transform(
            starts,
            lambda start: slice_code_points(
                code_points, start, start + chunk_chars + overlap
            ),
        ),
    )
    chunks_df = corpus_df.select("doc_id", F.posexplode(chunks).alias("chunk", "text"))
    return chunks_df.repartition("doc_id", "chunk")


def _find_token_boundaries(
    chunks_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Find pre-token end offsets in each chunk's `head` and `tail`, relative to that overlap."""

    def find_safe_boundaries(
        text: str, ends: np.ndarray, overlap_start: int
    ) -> list[int]:
        stable_ends = ends[
            (ends >= overlap_start)
            & (ends <= min(overlap_start + overlap, len(text)) - _BOUNDARY_MARGIN)
        ]
        # Whitespace tokenisation depends on the next character, so a piece must not end in it.
        return [
            end - overlap_start
            for end in stable_ends.tolist()
            if not text[end - 1].isspace()
        ]

    def find_batch_boundaries(batch: pa.RecordBatch) -> Columns:
        heads, tails = [], []
        for text in batch["text"].to_pylist():
            ends = np.fromiter(map(len, _pre_tokenize(text)), np.int64).cumsum()
            heads.append(find_safe_boundaries(text, ends, 0))
            tails.append(find_safe_boundaries(text, ends, chunk_chars))
        return {
            "doc_id": batch["doc_id"],
            "chunk": batch["chunk"],
            "head": heads,
            "tail": tails,
        }

    return map_batches(
        chunks_df,
        find_batch_boundaries,
        "doc_id long, chunk int, head array<int>, tail array<int>",
    )


def _align_chunks(
    chunks_df: DataFrame, boundaries_df: DataFrame, chunk_chars: int
) -> DataFrame:
    """Return the `text` of each `piece`, the span between two consecutive split points."""
    chunk_window = Window.partitionBy("doc_id").orderBy("chunk")
    split_point = F.array_min(
        F.array_intersect(F.lag("tail").over(chunk_window), "head")
    )
    ranges_df = boundaries_df.withColumn("seam", split_point).select(
        "doc_id",
        "chunk",
        F.count("seam").over(chunk_window).alias("piece"),
        F.coalesce("seam", F.lit(0)).alias("start"),
        (chunk_chars + F.coalesce(F.lead("seam").over(chunk_window), F.lit(0))).alias(
            "end"
        ),
    )
    trimmed_df = chunks_df.join(ranges_df, ["doc_id", "chunk"]).withColumn(
        "text", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    )
    return trimmed_df.groupBy("doc_id", "piece").agg(
        F.expr("listagg(text) WITHIN GROUP (ORDER BY chunk)").alias("text")
    )


def _encode_pieces(pieces_df: DataFrame, ranks_text: bytes) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        lookup_ids = _load_vocabulary(ranks_text).__getitem__
        ids = [
            b"".join(map(lookup_ids, _pre_tokenize(text)))
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "piece": batch["piece"], "ids": ids}

    return map_batches(pieces_df, encode_batch, "doc_id long, piece long, ids binary")


class _Vocabulary(TokenCache):
    """Cached mapping from pre-tokens to packed ids. `tokens` holds token bytes indexed by id."""

    def __init__(self, ranks_text: bytes) -> None:
        super().__init__(_MAX_CACHE_BYTES)
        entries = (line.split() for line in ranks_text.splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        ranks = {token: rank for rank, token in tokens_by_rank.items()}
        # The pattern matches the whole pre-token, so tiktoken only applies the BPE merges.
        encoding = tiktoken.Encoding(
            "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._merge = encoding.encode_ordinary

    def __missing__(self, pre_token: str) -> bytes:
        return self.remember(pre_token, pack_ids(self._merge(pre_token)))


@lru_cache(maxsize=1)
def _load_vocabulary(ranks_text: bytes) -> _Vocabulary:
    return _Vocabulary(ranks_text)
