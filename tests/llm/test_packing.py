"""Test sequence packing: plan counts and bounds, and packed pieces against tokenizer output."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from telemark.llm.packing import (
    PackingPattern,
    best_fit_decreasing,
    pack_pieces,
    plan_packing,
    assemble_sequences,
)
from telemark.llm.pieces import tokenize_into_pieces
from telemark.llm.queries import WORD_TOKENIZER_FILE
from telemark.llm.tokens import TOKEN_ID_DTYPE, get_vocabulary_path
from tests.llm.support import (
    documents,
    make_random_text,
    load_shared_texts,
    with_edge_case_rows,
)


def _total_repeats(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**10)))
def test_plan_packs_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern in plan_packing(counts, 40):
        assert pattern.repeats > 0 and 0 <= pattern.free == 40 - sum(
            pattern.lengths.elements()
        )
        packed_counts.update(
            {
                length: count * pattern.repeats
                for length, count in pattern.lengths.items()
            }
        )
    assert packed_counts == counts


def test_exact_complement_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        _total_repeats(plan_packing(counts, 100)),
        _total_repeats(best_fit_decreasing(counts, 100)),
    ) == (9, 11)


@pytest.mark.parametrize("pieces", [1_000, 100_000])
def test_plan_is_near_optimal_for_lognormal_lengths(pieces):
    rng = random.Random(pieces)
    lengths = [min(math.ceil(rng.lognormvariate(6.4, 1)), 4096) for _ in range(pieces)]
    assert _total_repeats(plan_packing(Counter(lengths), 4096)) <= math.ceil(
        1.001 * sum(lengths) / 4096
    )


def test_packed_sequences_preserve_all_document_tokens():
    path = get_vocabulary_path(WORD_TOKENIZER_FILE)
    capacity = 256
    docs, texts = with_edge_case_rows(
        [
            *load_shared_texts("sf0.001").values(),
            make_random_text(20_000, 1),
            "a " * 255,
            "a " * 256,
            "It's ~ 12~ e\u0301 \u0301x ΟΔΟΣ a\u00a0b\x1cc <|endoftext|>!",
            *["a hot length"] * 400,
        ]
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs, path, capacity), capacity)
    assert not packed_df.filter(f"start <> piece * {capacity}").count()
    pieces = {}
    for sequence in assemble_sequences(packed_df).collect():
        token_ids, position = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(), 0
        for offset, doc_id, piece, length in sequence.pieces:
            assert offset == position and (doc_id, piece) not in pieces
            position += length
            pieces[doc_id, piece] = token_ids[offset:position]
        assert position == len(token_ids) <= capacity
    tokenizer = Tokenizer.from_file(str(path))
    expected_tokens = {
        key: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for key, text in texts.items()
    }
    assert pieces == {
        (doc_id, start // capacity): token_ids[start : start + capacity]
        for doc_id, token_ids in expected_tokens.items()
        for start in range(0, len(token_ids), capacity)
    }


def test_rejects_unsupported_tokenizers_and_invalid_lengths(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(documents([]), get_vocabulary_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )
