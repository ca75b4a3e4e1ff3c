"""Test chunked byte-level BPE encoding against single-pass encoding with tiktoken."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from telemark.llm import byte_bpe
from telemark.llm.queries import BYTE_RANKS_FILE
from telemark.llm.tokens import TOKEN_ID_DTYPE, get_vocabulary_path
from tests.llm.support import (
    collect_by_id,
    documents,
    make_random_text,
    with_edge_case_rows,
)


def _assert_matches_reference_encoding(input_texts: list[str], **chunk_options) -> None:
    path = get_vocabulary_path(BYTE_RANKS_FILE)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoder = tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    docs, texts = with_edge_case_rows(input_texts)
    actual = collect_by_id(
        byte_bpe.decode(byte_bpe.encode(docs, path, **chunk_options), path)
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert np.frombuffer(
            actual[doc_id].ids, TOKEN_ID_DTYPE
        ).tolist() == reference_encoder.encode_ordinary(text)
        assert actual[doc_id].decoded == text.encode()


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(5, 5), (16, 9)])
def test_chunk_boundaries_do_not_change_tokens(chunk_chars, overlap):
    fragments = [
        " ",
        "  ",
        "\n",
        "\n\n",
        "\u00a0",
        "\x1c",
        "'",
        "'s",
        "'ll",
        "l",
        "re",
        "the",
        "é",
        "😀",
        "!",
        "12",
        "\ufeff",
        "<|endoftext|>",
        "unbelievableness" * 2,
        " " * 20,
    ]
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    _assert_matches_reference_encoding(texts, chunk_chars=chunk_chars, overlap=overlap)


def test_encodes_long_texts_and_pre_tokens_exceeding_chunk_size():
    _assert_matches_reference_encoding(
        [make_random_text(100_000, 1), "ab" * 40_000 + " end", " " * 50_000 + "x"]
    )


def test_rejects_insufficient_overlap():
    with pytest.raises(ValueError, match="overlap"):
        byte_bpe.encode(documents([]), get_vocabulary_path(BYTE_RANKS_FILE), overlap=2)
