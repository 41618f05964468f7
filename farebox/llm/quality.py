"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Training examples
are partitioned into shards of bounded size. In each epoch, every shard trains from the broadcast state and Spark
averages the per-shard deltas. Only this fixed-size state is collected to the driver.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import batches
from farebox.llm.corpus import bounded_sample
from farebox.llm.words import TextBytes
from farebox.workspace import scratch

NUM_FEATURES = 1 << 18

_BIAS_INDEX = NUM_FEATURES
_SHARD_BYTES = 8 << 20
# Word shapes map uppercase to "A", digits to "0", and lowercase or non-ASCII bytes to "a". Punctuation is preserved.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


class NGrams(NamedTuple):
    """Sparse feature vectors. ``indices`` has one row per word, and each entry has the value 1 / (words in its text)."""

    indices: np.ndarray
    offsets: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Apply the logistic function to each text's dot product with ``weights``."""
        word_counts = np.diff(self.offsets)
        weight_sums = np.bincount(
            batches.offsets_to_parent_indices(self.offsets),
            weights[self.indices].sum(axis=1),
            len(word_counts),
        )
        return 0.5 + 0.5 * np.tanh(
            (weights[_BIAS_INDEX] + weight_sums / np.maximum(word_counts, 1)) / 2
        )

    def take(self, texts: np.ndarray) -> "NGrams":
        """Return the feature vectors of the texts at the given indices."""
        word_counts = self.offsets[texts + 1] - self.offsets[texts]
        return NGrams(
            self.indices[batches.concat_ranges(self.offsets[texts], word_counts)],
            batches.lengths_to_offsets(word_counts),
        )


def hash_ngrams(texts: pa.Array) -> NGrams:
    """Hash each text's word and word-shape unigrams and bigrams into feature indices.

    A shape also encodes whether the word repeats the previous word or ends a trigram seen earlier in the text.
    Shape features let the model detect all-caps text, markup and repetition in words not seen during training.
    """
    text_bytes = TextBytes.of(texts)
    words = text_bytes.split()
    text_indices = batches.offsets_to_parent_indices(words.offsets)
    has_previous = np.diff(text_indices, prepend=-1) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    def extend_ngrams(ngrams: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
        return batches.mix64(lag(ngrams) + 1) + token_hashes

    unigrams = words.hashes()
    bigrams = extend_ngrams(unigrams, unigrams)
    is_repeated_trigram = pd.Index(
        extend_ngrams(bigrams, unigrams) + text_indices.astype(np.uint64)
    ).duplicated()
    shapes = (
        _to_word_shapes(text_bytes).split().hashes()
        + is_repeated_trigram
        + np.uint64(2) * (unigrams == lag(unigrams))
    )
    feature_groups = (unigrams, bigrams, shapes, extend_ngrams(shapes, shapes))
    return NGrams(
        np.stack(
            [
                (ngrams & (NUM_FEATURES - 1)).astype(np.int32)
                for ngrams in feature_groups
            ],
            axis=1,
        ),
        words.offsets,
    )


def _to_word_shapes(texts: TextBytes) -> TextBytes:
    """Replace each word with its shape, collapsing runs of the same shape character."""
    shape_bytes = np.frombuffer(
        texts.data.tobytes().translate(_WORD_SHAPE_TABLE), np.uint8
    )
    is_run_start = np.ones(len(shape_bytes) + 1, bool)
    is_run_start[1:-1] = shape_bytes[1:] != shape_bytes[:-1]
    is_run_start[texts.offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return TextBytes(
        shape_bytes[run_starts], np.searchsorted(run_starts, texts.offsets)
    )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: the learning rate ``alpha / (beta + sqrt(n))``, L1 and L2 penalties, and training length.

    In each epoch, a shard makes one full pass over its examples, then cycles until it has made ``min_steps`` updates.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.002
    l2: float = 0.002
    batch_size: int = 16
    min_steps: int = 150
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, examples: NGrams, labels: np.ndarray
    ) -> np.ndarray:
        """Run mini-batch updates on the examples and return an updated copy of ``state``, whose rows are z and n."""
        z, n = state = state.copy()
        weights = self.weights(z, n)
        for step in range(
            max(self.min_steps, math.ceil(len(labels) / self.batch_size))
        ):
            batch_indices = np.arange(
                step * self.batch_size, (step + 1) * self.batch_size
            ) % len(labels)
            batch = examples.take(batch_indices)
            errors = batch.probabilities(weights) - labels[batch_indices]
            word_counts = np.diff(batch.offsets)
            gradient_terms = np.repeat(
                errors / np.maximum(word_counts, 1),
                word_counts * batch.indices.shape[1],
            )
            gradient = np.append(
                np.bincount(batch.indices.ravel(), gradient_terms, NUM_FEATURES),
                errors.sum(),
            )
            active = np.flatnonzero(gradient != 0)
            new_n = n[active] + gradient[active] ** 2
            z[active] += (
                gradient[active]
                - (np.sqrt(new_n) - np.sqrt(n[active])) / self.alpha * weights[active]
            )
            n[active] = new_n
            weights[active] = self.weights(z[active], new_n)
        return state


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. ``weights`` holds one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` has quality label 1.

        The score depends only on the text, so duplicate rows are preserved and get the same score. A null or empty
        text has no features and is scored on the bias alone. Other columns pass through.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving the columns unchanged."""
        return docs.where(self._probability(docs.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        return batches.map_text_batches(
            lambda texts: pa.array(
                hash_ngrams(texts).probabilities(broadcast_weights.value)
            ),
            "double",
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model on the full text of at most ``max_examples`` labeled documents.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``quality``. Labels other than 0 and 1 and
    labels with no matching document are ignored, and duplicate rows count once. With no examples, all texts score 0.5.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", "quality").where(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(valid_labels, "doc_id", max_examples)), "doc_id"
    )
    state = np.zeros((2, NUM_FEATURES + 1))
    with scratch(spark) as work:
        examples = work.keep(
            labeled_docs.withColumn("text", batches.sanitize_text("text")).distinct()
        )
        num_shards = (
            1
            + (examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // _SHARD_BYTES
        )
        sharded_examples = work.hold(shard_examples(examples, num_shards))
        for _ in range(learner.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            deltas = sharded_examples.mapInArrow(
                partial(_train_shard, learner, broadcast_state),
                "feature int, z float, n float",
            )
            totals = (
                deltas.groupBy("feature")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            state[:, totals["feature"].to_numpy()] += (
                np.stack([totals["z"], totals["n"]]) / num_shards
            )
            broadcast_state.unpersist()
    return QualityModel(learner.weights(*state).astype(np.float32))


def shard_examples(examples: DataFrame, num_shards: int) -> DataFrame:
    """Shuffle examples into evenly sized partitions.

    The hash differs from the sampling hash, whose values are all small for the sampled rows.
    """
    shard_hash = F.xxhash64(F.lit("shard"), "doc_id")
    return examples.repartitionById(
        num_shards, F.pmod(shard_hash, F.lit(num_shards)).cast("int")
    ).sortWithinPartitions(shard_hash)


def _train_shard(
    learner: FtrlConfig, shared: Broadcast, shard: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on one shard, starting from the broadcast state, and yield the per-feature deltas of z and n."""
    feature_chunks, labels = [], []
    for batch in shard:
        feature_chunks += map(hash_ngrams, batches.iter_chunks(batch["text"]))
        labels += batch["quality"].to_pylist()
    if labels:
        offsets = batches.lengths_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in feature_chunks])
        )
        examples = NGrams(
            np.concatenate([chunk.indices for chunk in feature_chunks]), offsets
        )
        delta_z, delta_n = (
            learner.learn(shared.value, examples, np.array(labels)) - shared.value
        ).astype(np.float32)
        updated_features = np.flatnonzero(delta_z).astype(np.int32)
        yield pa.record_batch(
            {
                "feature": updated_features,
                "z": delta_z[updated_features],
                "n": delta_n[updated_features],
            }
        )
