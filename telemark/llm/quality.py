"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013). Each learner trains on one shard of the
examples, and their states are averaged after every epoch (McDonald et al., NAACL 2010).
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.batches import (
    Columns,
    map_batches,
    bounds_to_group_ids,
    find_run_bounds,
    split_batches,
)
from telemark.llm.corpus import texts
from telemark.llm.scaling import checkpoint
from telemark.llm.sliding import hash_pairs
from telemark.llm.words import Words, build_byte_class_table
from telemark.session import repartition_small_input

# Treat digit and punctuation runs as separate words and preserve case: they signal low quality.
_WORD_CLASSES = build_byte_class_table(string.digits, string.punctuation)
# The bias, plus one feature for each log2 bucket of the word count.
_UNHASHED_FEATURES = 1 + 32
# Weight the length like a frequent word. At full weight it dominates on small training sets.
_LENGTH_FEATURE_WEIGHT = 1 / 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the quality model."""

    max_examples: int = 40_000
    """Maximum number of labelled documents to train on, sampled by a hash of their id."""
    examples_per_learner: int = 4_000
    epochs: int = 4
    feature_bits: int = 18
    alpha: float = 4.0
    beta: float = 1.0
    """The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients))."""
    l1: float = 0.01
    l2: float = 0.01

    def weights(
        self, grad_sums: np.ndarray, squared_grad_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums and squared gradient sums."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with one weight per feature. `examples` is the training set size."""

    weights: np.ndarray
    feature_bits: int
    examples: int

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return each document's `score` in [0, 1] and `predicted`: 1 if >= `threshold`, else 0.

        Uses only the text and requires no shuffle. All texts without words get the same score.
        See `telemark.llm` for how malformed rows are handled.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            features, values, bounds = _vectorize_texts(
                batch["text"], self.feature_bits
            )
            margins = np.add.reduceat(self.weights[features] * values, bounds[:-1])
            return {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}

        scores = map_batches(
            repartition_small_input(texts(docs)),
            score_batch,
            "doc_id long, score double",
        )
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in the `label` column of `labels`.

    Null and other labels are ignored, and multiple labels for one document are averaged. With no
    examples, every weight is 0 and every score is 0.5. Training is deterministic.
    """
    corpus = texts(docs)
    doc_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    id_hash = F.xxhash64("doc_id")
    matched_labels = doc_labels.join(corpus, "doc_id", "left_semi")
    sample = checkpoint(
        matched_labels.orderBy(id_hash, "doc_id").limit(training.max_examples)
    )
    num_examples = sample.count()
    state = np.zeros((2, 2**training.feature_bits + _UNHASHED_FEATURES))
    if num_examples:
        num_learners = math.ceil(num_examples / training.examples_per_learner)
        shards = corpus.join(F.broadcast(sample), "doc_id").repartitionById(
            num_learners, F.pmod(id_hash, F.lit(num_learners)).cast("int")
        )
        examples = checkpoint(shards.sortWithinPartitions(id_hash, "doc_id"))
        for _ in range(training.epochs):
            state = state + _train_epoch(examples, state, training) / num_examples
    return QualityModel(training.weights(*state), training.feature_bits, num_examples)


def _train_epoch(
    examples: DataFrame, initial_state: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Run one epoch and sum the learners' state deltas, each weighted by its example count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, num_examples = initial_state.copy(), 0
        for batch in split_batches(batches):
            features, values, bounds = _vectorize_texts(
                batch["text"], training.feature_bits
            )
            for (start, end), target in zip(
                pairwise(bounds), batch["label"].to_numpy()
            ):
                _apply_ftrl_update(
                    state, features[start:end], values[start:end], target, training
                )
            num_examples += batch.num_rows
        grad_sums, squared_grad_sums = (state - initial_state) * num_examples
        updated = np.flatnonzero(squared_grad_sums)
        yield pa.record_batch(
            {
                "feature": updated,
                "pull": grad_sums[updated],
                "squares": squared_grad_sums[updated],
            }
        )

    partition_deltas = examples.mapInArrow(
        train_partition, "feature long, pull double, squares double"
    )
    # At most one row per feature is collected to the driver.
    feature, *sums = (
        partition_deltas.groupBy("feature").sum("pull", "squares").toArrow().columns
    )
    delta = np.zeros_like(initial_state)
    delta[:, feature.to_numpy()] = [column.to_numpy() for column in sums]
    return delta


def _apply_ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    target: float,
    training: TrainingConfig,
) -> None:
    grad_sums = state[0][features]
    squared_grad_sums = state[1][features]
    weights = training.weights(grad_sums, squared_grad_sums)
    gradient = (_sigmoid((weights * values).sum()) - target) * values
    new_squared_grad_sums = squared_grad_sums + gradient**2
    sigma = (
        np.sqrt(new_squared_grad_sums) - np.sqrt(squared_grad_sums)
    ) / training.alpha
    state[0][features] = grad_sums + gradient - sigma * weights
    state[1][features] = new_squared_grad_sums


def _vectorize_texts(
    text_array: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to sparse (CSR) rows: feature indices, values and row bounds.

    Features are hashed unigrams and bigrams. Each value is the square root of the feature's
    relative frequency, giving unit L2 norm regardless of text length. Bigrams that repeat a word
    all share one hash, since the repetition is more informative than the word. Each row ends with
    the bias and the log2 bucket of its word count.
    """
    words = Words.of(text_array, _WORD_CLASSES)
    unigrams = words.hashes()
    row_indices = bounds_to_group_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    bigrams = hash_pairs(unigrams[:-1], unigrams[1:]) * (unigrams[:-1] != unigrams[1:])
    is_same_doc = row_indices[:-1] == row_indices[1:]
    hashed_features = (
        np.concatenate([unigrams, bigrams[is_same_doc]]) >> (64 - feature_bits)
    ).view(np.int64)
    bias_index = 2**feature_bits
    row_starts = np.arange(len(text_array) + 1) << 32
    entry_keys = np.concatenate(
        [
            row_starts[np.concatenate([row_indices, row_indices[1:][is_same_doc]])]
            + hashed_features,
            row_starts[:-1] + bias_index,
            row_starts[:-1] + bias_index + 1 + np.frexp(word_counts)[1],
        ]
    )
    entry_keys.sort()
    run_bounds = find_run_bounds(entry_keys)
    entry_keys = entry_keys[run_bounds[:-1]]
    features = entry_keys & (2**32 - 1)
    ngram_totals = np.maximum(2 * word_counts - 1, 1)[entry_keys >> 32]
    feature_masks = [features < bias_index, features == bias_index]
    frequencies = np.select(
        feature_masks, [np.diff(run_bounds) / ngram_totals, 1.0], _LENGTH_FEATURE_WEIGHT
    )
    return features, np.sqrt(frequencies), np.searchsorted(entry_keys, row_starts)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
