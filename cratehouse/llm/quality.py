"""A quality classifier: logistic regression over hashed word n-grams.

Training uses the follow-the-regularised-leader (FTRL) updates of McMahan et al., "Ad Click
Prediction: a View from the Trenches" (2013). Parallel tasks each train on a shard of the
examples, and their optimizer states are averaged after every epoch.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, pmod, xxhash64

from cratehouse.llm.arrays import mix64, run_bounds
from cratehouse.llm.runtime import (
    Batches,
    corpus_job,
    map_batches,
    read_table,
    text_bytes,
    apply_text_kernel,
)
from cratehouse.llm.texts import TextSlices, TextBlock, iter_text_blocks, ngram_hashes
from cratehouse.session import materialize
from cratehouse.sources.filesystem import FileSystem

ACCEPTANCE_THRESHOLD = 0.5

_MODEL_FILE = "quality_model.json"
_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[list(b"0123456789")] = _DIGIT
_BYTE_CLASSES[[byte for byte in range(256) if byte > 127 or chr(byte).isalpha()]] = (
    _LETTER
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the quality classifier.

    Training uses at most ``max_examples`` labelled documents, sampled with ``seed``. ``rate`` and
    ``damping`` control the per-coordinate learning rate (the paper's alpha and beta); ``l1``
    regularisation drives most weights to exactly zero.
    """

    max_examples: int = 20_000
    longest_ngram: int = 2
    feature_bits: int = 18
    epochs: int = 4
    learners: int = 6
    rate: float = 2.0
    damping: float = 0.2
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray
    training: TrainingConfig

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        fs = FileSystem(spark, path)
        model_data = json.loads(fs.read_text(f"{fs.root}/{_MODEL_FILE}"))
        return cls(
            np.array(model_data["weights"]), TrainingConfig(**model_data["training"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for later scoring. The directory must not already contain a model."""
        model_data = {
            "training": asdict(self.training),
            "weights": self.weights.tolist(),
        }
        FileSystem(spark, path).create(_MODEL_FILE, json.dumps(model_data).encode())

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored using only the bias."""
        weights_bc = SparkSession.active().sparkContext.broadcast(self.weights)
        config = self.training

        def score(block: TextBlock) -> pa.Array:
            rows, features, values = _extract_features(block, config)
            dot_products = np.bincount(
                rows, weights_bc.value[features] * values, len(block)
            )
            return pa.array(_logistic(dot_products + weights_bc.value[-1]))

        return apply_text_kernel(score, "double", text)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Other label values, and labels with unknown or null ids, are ignored. Each id is deduplicated to
    one example, using its mean label and its first text in byte order. With no examples, every
    score is 0.5. The model is independent of the input partitioning.
    """
    examples = _sample_training_examples(docs, labels, config)
    state = np.zeros((2, (1 << config.feature_bits) + 1))
    for _ in range(config.epochs):
        state = _train_epoch(examples, state, config)
    return QualityModel(_weights(*state, config), config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add each document's quality ``score`` and ``predicted`` label."""
    scored = docs.withColumn("score", model.score())
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to documents with predicted label 1, leaving their columns unchanged."""
    return docs.filter(model.score() >= ACCEPTANCE_THRESHOLD)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout set (one third of all ids)."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts, partitioned by learner and sorted by a seeded hash."""
    id_hash = xxhash64(lit(config.seed), "doc_id")
    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = broadcast(
        matched_labels.orderBy(id_hash, "doc_id").limit(config.max_examples)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(sample, "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    sharded = examples.withColumn(
        "learner", pmod(id_hash, lit(config.learners)).cast("int")
    )
    sharded = sharded.repartitionById(config.learners, "learner")
    return materialize(sharded.sortWithinPartitions("learner", id_hash, "doc_id"))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each learner for one epoch starting from ``state`` and return the averaged state."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Batches) -> Batches:
        for learner, shard in groupby(_sparse_examples(batches, config), itemgetter(0)):
            local_state = state_bc.value.copy()
            for _, label, features, values in shard:
                _ftrl_update(local_state, label, features, values, config)
            state_bytes = local_state.astype("<f4").tobytes()
            yield pa.record_batch({"learner": [learner], "state": [state_bytes]})

    results = sorted(
        map_batches(examples, train_partition, "learner bigint, state binary").collect()
    )
    state_bc.unpersist()
    states = [np.frombuffer(row.state, "<f4").reshape(state.shape) for row in results]
    return np.mean(states or [state], axis=0, dtype=np.float64)


def _sparse_examples(
    batches: Batches, config: TrainingConfig
) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """Yield ``(learner, label, features, values)`` per example, with a bias feature of value 1."""
    bias_index = 1 << config.feature_bits
    for batch in batches:
        metadata = zip(batch["learner"].to_pylist(), batch["label"].to_pylist())
        for block in iter_text_blocks(batch["text"].to_pylist()):
            rows, features, values = _extract_features(block, config)
            offsets = np.searchsorted(rows, np.arange(1, len(block)))
            for row_features, row_values in zip(
                np.split(features, offsets), np.split(values, offsets)
            ):
                yield *next(metadata), np.append(row_features, bias_index), np.append(
                    row_values, 1.0
                )


def _ftrl_update(
    state: np.ndarray,
    label: float,
    features: np.ndarray,
    values: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Apply one in-place FTRL update to the adjusted and squared gradient sums in ``state``."""
    grad_sums = state[0, features]
    sq_sums = state[1, features]
    weights = _weights(grad_sums, sq_sums, config)
    gradient = (_logistic((weights * values).sum()) - label) * values
    new_sq_sums = sq_sums + gradient**2
    sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / config.rate
    state[0, features], state[1, features] = (
        grad_sums + gradient - sigma * weights,
        new_sq_sums,
    )


def _weights(
    grad_sums: np.ndarray, sq_sums: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    soft_thresholded = grad_sums - np.clip(grad_sums, -config.l1, config.l1)
    return -soft_thresholded / (
        (config.damping + np.sqrt(sq_sums)) / config.rate + config.l2
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _extract_features(
    block: TextBlock, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors in COO format: ``(rows, features, values)``.

    A feature's value is the square root of its relative frequency among the text's n-grams.
    """
    rows, *streams = _words_and_shapes(block)
    keys = []
    for length in range(1, config.longest_ngram + 1):
        end_rows = rows[length - 1 :]
        within_text = rows[: len(end_rows)] == end_rows
        for stream in streams:
            features = ngram_hashes(stream, length) >> 64 - config.feature_bits
            keys.append(
                (end_rows << config.feature_bits | features.view(np.int64))[within_text]
            )
    keys = np.sort(np.concatenate(keys))
    bounds = run_bounds(keys)
    keys, counts = keys[bounds[:-1]], np.diff(bounds)
    rows = keys >> config.feature_bits
    features = keys & (1 << config.feature_bits) - 1
    return rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows])


def _words_and_shapes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and word-shape hash of each run of letters, digits or symbols.

    A word shape encodes the character class, capitalisation, and whether the token repeats one of
    the previous two. Shapes let all-caps and repetition signals generalise to unseen words.
    """
    data = np.frombuffer(block.data, np.uint8)
    classes = _BYTE_CLASSES[data]
    bounds = run_bounds(classes)
    token_runs = np.flatnonzero(classes[bounds[:-1]] != _SPACE)
    starts = bounds[token_runs]
    ends = bounds[token_runs + 1]
    words = TextSlices(
        block.data.lower(), starts, ends - starts, np.searchsorted(starts, block.bounds)
    )
    hashes = words.hashes()
    is_repeat = np.zeros(len(words), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            words.rows[lag:] == words.rows[:-lag]
        )
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    shapes = classes[starts]
    for flag in (is_upper[starts], is_upper[ends - 1], is_repeat):
        shapes = shapes << 1 | flag
    return words.rows, hashes, mix64(shapes)


@corpus_job
def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, training only on labels that are not ``held_out``."""
    docs = read_table(spark, source, "documents")
    model = train_classifier(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
