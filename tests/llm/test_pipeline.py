"""Test the corpus pipeline end to end on synthetic documents and edge-case rows."""

import zlib

import pytest

import corpus_pipeline
from telemark.llm.packing import assemble_sequences
from telemark.llm.tokens import TOKEN_ID_BYTES
from telemark.session import materialize_as_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_random_words,
    make_random_text,
    load_shared_texts,
)
from tests.llm.test_sanitisation import reference_sanitise
from tests.support import get_data_dir


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark):
    texts = load_shared_texts("sf0.01").values()
    clean_texts = list(
        {
            text[:40]: text
            for text in texts
            if text.count(" the ") > 30
            and text.count(", ") > 20
            and not set(text) & set("0123456789|!*")
        }.values()
    )[:4]
    # Document 10 is deliberately corrupted, and the email address is fictitious.
    docs = documents(
        [
            *enumerate(clean_texts),
            (10, clean_texts[0].upper().replace(" ", "!! ")),
            (11, clean_texts[1]),
            (12, replace_random_words(clean_texts[2], 2, 1)),
            (3, clean_texts[3] + " ann@mail.example"),
        ]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, get_data_dir("sf0.01")))
        stage_outputs.append(docs)
    assert [sorted({row.doc_id for row in df.collect()}) for df in stage_outputs] == [
        [0, 1, 2, 3, 11, 12],
        [0, 2, 3, 11, 12],
        *[[0, 2, 3, 11]] * 3,
    ]
    masked_text = reference_sanitise(
        {doc_id: row.text for doc_id, row in collect_by_id(stage_outputs[2]).items()}
    )[3]
    assert masked_text.endswith(" [EMAIL]")
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(stage_outputs[3]).items()
    } == {
        0: clean_texts[0],
        2: clean_texts[2],
        3: masked_text,
        11: clean_texts[1],
    }


def test_masks_name_linked_to_unique_email_after_deduplication(spark):
    # The name and email address are fictitious.
    pii_text = "Thornwick Quell at tq@mail.example"
    clean_texts = {number: f"at the quay {number}" for number in range(2, 30)}
    docs = documents([(0, pii_text), (1, pii_text), *clean_texts.items()])
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = materialize_as_table(stage(spark, docs, get_data_dir("sf0.001")))
    actual = {doc_id: row.text for doc_id, row in collect_by_id(docs).items()}
    assert actual == {1: "t* q* at [EMAIL]", **clean_texts}


def test_packing_output_is_sufficient_to_assemble_sequences(spark):
    docs = documents(
        enumerate(
            [
                make_random_text(3000, 1),
                make_random_text(200, 2),
                make_random_text(20, 3),
            ]
        )
    )
    packed_df = materialize_as_table(corpus_pipeline.pack_sequences(spark, docs, ""))
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    pieces = packed_df.collect()
    for piece in pieces:
        token_bytes = sequences[piece.sequence_id].ids[piece.offset * TOKEN_ID_BYTES :][
            : piece.length * TOKEN_ID_BYTES
        ]
        assert (token_bytes, zlib.crc32(token_bytes)) == (piece.ids, piece.ids_crc32)
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in pieces
    )
    assert 1 < len(sequences) < len(pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    docs = documents(EDGE_CASE_ROWS)
    data_dir = get_data_dir("sf0.001")
    result_df = stage(spark, docs, data_dir)
    doc_ids = {row[0] for row in EDGE_CASE_ROWS} - {None}
    if name == "quality":
        assert collect_by_id(result_df).keys() <= doc_ids
    else:
        assert collect_by_id(result_df).keys() == (
            doc_ids - {-7} if name == "exact_dedup" else doc_ids
        )
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert stage(spark, documents([]), data_dir).collect() == []
