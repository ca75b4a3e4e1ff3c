"""Test the quality classifier on held-out documents and edge-case input."""

import pyarrow.parquet as pq
import pytest

from telemark.llm.quality import TrainingConfig, train
from telemark.llm.queries import quality_scores
from tests.llm.support import collect_by_id, make_random_text, with_edge_case_rows
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def _make_junk_text(seed: int) -> str:
    # Deliberately corrupt the text to simulate a low-quality document.
    return make_random_text(60, seed).upper().replace(" ", "!!! ")


def _make_clean_text(seed: int) -> str:
    return make_random_text(60, seed).replace(" ", " the ")


def test_meets_per_class_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    predictions = collect_by_id(quality_scores(spark, data_dir))
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        rows = [predictions[row["doc_id"]] for row in labels if row["quality"] == label]
        is_correct = [row.predicted == label for row in rows if row.held_out]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_multi_learner_training_caps_sample_size_and_is_independent_of_partitioning(
    spark,
):
    input_texts = [
        (_make_clean_text if seed % 2 else _make_junk_text)(seed) for seed in range(200)
    ] + [_make_clean_text(0) * 2000]
    docs, texts = with_edge_case_rows(input_texts)
    label_rows = [(seed, seed % 2) for seed in range(150)] + [
        (1, 1),
        (160, None),
        (None, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    config = TrainingConfig(max_examples=90, examples_per_learner=30, epochs=2)
    model = train(docs, labels_df, training=config)
    assert model.examples == 90
    assert model.weights == pytest.approx(
        train(docs.repartition(3), labels_df, training=config).weights
    )
    predictions = collect_by_id(model.score(docs))
    assert predictions.keys() == texts.keys()
    assert [predictions[doc_id].predicted for doc_id in range(150, 201)] == [
        0,
        1,
    ] * 25 + [1]
    assert (
        0 < predictions[-7].score == predictions[-6].score == predictions[-5].score < 1
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs, _ = with_edge_case_rows([])
    model = train(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in model.score(docs).collect()} == {0.5}
