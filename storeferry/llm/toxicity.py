"""A convolutional toxicity classifier in NumPy, with thresholds calibrated per language.

A word's embedding is the sum of its word and stem vectors, which handles word forms not seen in
training. Each vector is stored in two rows of a hashed embedding table to tolerate a single
collision. Filters of several widths are convolved over the text, followed by global max pooling
and a logistic output layer, so a toxic phrase has the same weight regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import annotate
from storeferry.llm.blame import CandidateFeatures, estimate_toxicity_probabilities
from storeferry.llm.frames import hash_sample, pack_rows, unpack_rows
from storeferry.llm.words import (
    ALPHANUMERIC_WORD,
    Words,
    lengths_to_offsets,
    window_hashes,
)
from storeferry.operators.ranking import get_top_n_per_group
from storeferry.sources.files import Snapshot

DEFAULT_THRESHOLD = 0.3

_PADDING = 0
_STEM_BYTES = 5
_EVIDENCE_SCALE = 2.5
_WORDS_PER_BATCH = 1 << 14
_THRESHOLD_STEPS = 100
_SAMPLE_PARTS = 8


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters and training sample limits.

    The sample contains at most ``sample_per_label`` complete documents per label, selected by
    hash, and at most ``sample_words`` words in total, at eight bytes per word.
    """

    table_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    sample_per_label: int = 8_000
    sample_words: int = 10_000_000
    updates: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


class TextConvNet:
    """A text CNN. Each input is an array of words, encoded as packed 32-bit word and stem hashes."""

    def __init__(self, config: ModelConfig):
        rng = np.random.default_rng(config.seed)
        self.design = config
        self.span = max(config.widths)
        self.embeddings = np.zeros(
            (1 << config.table_bits, config.dimensions), np.float32
        )
        # All filters are stored at the maximum width; narrower ones have trailing weights masked.
        widths = np.repeat(config.widths, config.filters)
        self.mask = (
            np.arange(self.span * config.dimensions)
            < widths[:, None] * config.dimensions
        )
        self.kernels = (rng.normal(0, 0.1, self.mask.shape) * self.mask).astype(
            np.float32
        )
        self.cutoffs = np.zeros(len(widths), np.float32)
        self.readout = np.zeros(len(widths), np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        pooled, _ = self._pool(*self._joined(texts), locate=False)
        return _sigmoid(self._logits(pooled).astype(np.float64))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Minimise log loss with Adam. Gradients flow only through each filter's argmax window."""
        config = self.design
        rng = np.random.default_rng(self.design.seed)
        if labels.all() or not labels.any():
            self.bias[:] = 10 if labels.any() else -10
            return
        self._initialise(texts, labels, rng)
        dense_params = [self.kernels, self.cutoffs, self.readout, self.bias]
        moments = [np.zeros((2, *weights.shape)) for weights in dense_params]
        epochs = -(-config.updates * config.batch_size // len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for step in range(config.updates):
            batch = order[step * config.batch_size :][: config.batch_size]
            dense_grads, words, embedding_grads = self._gradients(
                [texts[i] for i in batch], labels[batch]
            )
            learning_rate = config.learning_rate * (1 - step / config.updates)
            for weights, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                weights -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
                )
            # Use plain SGD for the embeddings: an adaptive learning rate would overfit rare words.
            for rows in self._rows(*_split_hashes(words)):
                np.subtract.at(
                    self.embeddings, rows, 2 * learning_rate * embedding_grads
                )
            self.embeddings[_PADDING] = 0

    def _initialise(
        self, texts: list[np.ndarray], labels: np.ndarray, rng: Generator
    ) -> None:
        """Initialise the first two embedding dimensions from word and stem toxicity estimates.

        With random embeddings, max pooling needs far more examples to find the few predictive
        words. The remaining dimensions are random for common words and zero for all others.
        """
        feature_sets = [
            CandidateFeatures((_split_hashes(text)[i] for text in texts), labels)
            for i in range(2)
        ]
        for dimension, (features, probs) in enumerate(
            zip(feature_sets, estimate_toxicity_probabilities(feature_sets))
        ):
            evidence = -_EVIDENCE_SCALE * np.log1p(-probs)
            for rows in self._rows(features.hashes):
                np.maximum.at(self.embeddings[:, dimension], rows, evidence)
            common_rows = np.stack(self._rows(features.common))
            shape = common_rows.shape[1], self.design.dimensions - 2
            self.embeddings[common_rows, 2:] = rng.normal(0, 0.1, shape)
        self.readout[:], self.bias[:] = 0.1, -4
        self.kernels[0], self.kernels[0, :2], self.readout[0] = 0, 1, 3

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> tuple:
        words, offsets = self._joined(texts)
        pooled, max_indices = self._pool(words, offsets, locate=True)
        logit_grads = (_sigmoid(self._logits(pooled)) - labels) / len(texts)
        preactivations = pooled + self.cutoffs
        pooled_grads = logit_grads[:, None] * self.readout * (preactivations >= 0)

        windows = words[max_indices[..., None] + np.arange(self.span)]
        inputs = self._embed(windows.ravel()).reshape(*max_indices.shape, -1)
        kernel_grads = np.einsum("tf,tfi->fi", pooled_grads, inputs) * self.mask
        embedding_grads = (pooled_grads[..., None] * self.kernels).reshape(
            -1, self.design.dimensions
        )
        dense_grads = [
            kernel_grads,
            pooled_grads.sum(0),
            logit_grads @ preactivations.clip(0),
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, windows.ravel(), embedding_grads * len(texts)

    def _pool(self, words: np.ndarray, offsets: np.ndarray, locate: bool) -> tuple:
        """Convolve and max-pool each text in fixed-size chunks, tracking argmax if ``locate``."""
        pooled = np.full((len(offsets) - 1, len(self.kernels)), -np.inf, np.float32)
        max_indices = np.zeros(pooled.shape, np.int64)
        kernels = np.split(self.kernels, self.span, axis=1)
        for start in range(0, offsets[-1], _WORDS_PER_BATCH):
            size = min(_WORDS_PER_BATCH, offsets[-1] - start)
            vectors = self._embed(words[start : start + size + self.span - 1])
            feature_maps = sum(
                k @ vectors[lag : lag + size].T for lag, k in enumerate(kernels)
            )
            first = offsets.searchsorted(start, "right") - 1
            end = offsets.searchsorted(start + size)
            text_starts = np.maximum(offsets[first:end] - start, 0)
            chunk_max = np.maximum.reduceat(feature_maps, text_starts, axis=1).T
            if locate:
                chunk_argmax = [
                    segment.argmax(1)
                    for segment in np.split(feature_maps, text_starts[1:], axis=1)
                ]
                is_new_max = chunk_max > pooled[first:end]
                max_indices[first:end][is_new_max] = (
                    start + text_starts[:, None] + chunk_argmax
                )[is_new_max]
            np.maximum(pooled[first:end], chunk_max, out=pooled[first:end])
        return pooled, max_indices

    def _joined(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated texts and their offsets, padded so no window spans two texts."""
        left_pad, right_pad = (
            np.full(n, _PADDING, np.uint64) for n in (self.span, self.span - 1)
        )
        words = np.concatenate(
            [*(part for text in texts for part in (left_pad, text)), right_pad]
        )
        return words, lengths_to_offsets([len(text) + self.span for text in texts])

    def _rows(self, *hash_arrays: np.ndarray) -> list[np.ndarray]:
        shift = np.uint32(32 - self.design.table_bits)
        return [
            hashes * np.uint32(factor) >> shift
            for hashes in hash_arrays
            for factor in (1, 0x9E3779B1)
        ]

    def _embed(self, words: np.ndarray) -> np.ndarray:
        """Sum the word and stem vectors, each the elementwise median of its two rows and zero."""
        vectors = (
            self.embeddings.take(rows, axis=0)
            for rows in self._rows(*_split_hashes(words))
        )
        return sum(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), 0))
            for a, b in batched(vectors, 2)
        )

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled + self.cutoffs).clip(0) @ self.readout + self.bias


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: ModelConfig = ModelConfig()
) -> TextConvNet:
    """Train the classifier on a bounded sample of documents whose ``toxic`` label is 0 or 1.

    Null labels and IDs are ignored, and documents with conflicting labels are treated as toxic.
    Near duplicates count once, so their neutral words are not learned as toxic. If the sample has
    only one class, the model always predicts it; if it is empty, the model predicts non-toxic.
    """
    with Snapshot(_clean_labels(labels), "labels") as valid_labels:
        sampled_labels, sample_key = valid_labels.rows.limit(0), (
            F.lit(config.seed),
            "doc_id",
        )
        for label, count in valid_labels.rows.groupBy("toxic").count().collect():
            class_rows = valid_labels.rows.where(F.col("toxic") == label)
            sampled_labels = sampled_labels.union(
                hash_sample(class_rows, config.sample_per_label, count, *sample_key)
            )
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = (
            annotate(sample, "signature long, words binary", _encode, "text")
            .select("toxic", "signature", "doc_id", "words")
            .repartitionById(
                _SAMPLE_PARTS, (F.col("signature") % _SAMPLE_PARTS).cast("int")
            )
            .sortWithinPartitions("signature", "doc_id")
        )
        examples, word_budget = {}, config.sample_words
        for toxic, signature, _, words in sample.toLocalIterator():
            words = np.frombuffer(words, np.uint64)
            if (toxic, signature) not in examples and len(words) < word_budget:
                examples[toxic, signature], word_budget = (
                    words,
                    word_budget - len(words) - 1,
                )

    model = TextConvNet(config)
    model.fit(list(examples.values()), np.array([toxic for toxic, _ in examples]))
    return model


def with_toxicity(docs: DataFrame, model: TextConvNet) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 based only on ``text``, treating null text as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [broadcast_model.value.score(hashed_words(texts))]

    return annotate(docs, "score double", score_batch, "text")


def calibrate(
    docs: DataFrame, labels: DataFrame, model: TextConvNet, min_examples: int = 30
) -> Snapshot:
    """Find the ``threshold`` that maximises F1 over all labelled documents of each ``lang``.

    Ties are broken by proximity to the default threshold. Languages with fewer than
    ``min_examples`` of either class are omitted. Null is treated as a separate language.
    """
    with Snapshot(_clean_labels(labels), "labels") as valid_labels:
        rows = docs.select("doc_id", "lang", "text")
        # If the labels are too large to broadcast, score before joining to avoid shuffling text.
        if valid_labels.is_small:
            scored = with_toxicity(rows.join(valid_labels.lookup(), "doc_id"), model)
        else:
            scored = with_toxicity(rows, model).join(valid_labels.rows, "doc_id")
        score_bin = F.least(
            F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
        )
        histogram = scored.groupBy("lang", score_bin.alias("top")).agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("n")
        )
        candidate_step = F.explode(
            F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))
        ).alias("step")
        metrics = (
            histogram.select("*", candidate_step)
            .groupBy("lang", "step")
            .agg(
                F.expr("sum(IF(top >= step, toxic, 0)) AS caught"),
                F.expr("sum(IF(top >= step, n, 0)) AS rejected"),
                F.expr("sum(toxic) AS toxic"),
                F.expr("sum(n - toxic) AS clean"),
            )
        )
        metrics = metrics.where(F.least("toxic", "clean") >= max(min_examples, 1))
        threshold = (F.col("step") / _THRESHOLD_STEPS).alias("threshold")
        order_by = [
            F.expr("caught / (rejected + toxic)").desc(),
            F.abs(threshold - DEFAULT_THRESHOLD),
        ]
        best = get_top_n_per_group(metrics, ["lang"], [*order_by, "step"], 1)
        return Snapshot(best.select("lang", threshold), "thresholds")


def flag_toxic(docs: DataFrame, model: TextConvNet, thresholds: Snapshot) -> DataFrame:
    """Add or replace the ``score``, per-language ``threshold`` and ``rejected`` columns.

    Each row is classified by its own text and language, so null or duplicate IDs have no effect.
    """
    return unpack_rows(
        _score_and_flag(docs, model, thresholds), "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: TextConvNet, thresholds: Snapshot) -> DataFrame:
    """Drop the rows that ``flag_toxic`` rejects and return the rest unchanged."""
    return unpack_rows(_score_and_flag(docs, model, thresholds).where("NOT rejected"))


def _score_and_flag(
    docs: DataFrame, model: TextConvNet, thresholds: Snapshot
) -> DataFrame:
    language_thresholds = thresholds.lookup().toDF("language", "own")
    return (
        with_toxicity(pack_rows(docs, "lang", "text"), model)
        .join(language_thresholds, F.col("lang").eqNullSafe(F.col("language")), "left")
        .withColumn("threshold", F.coalesce("own", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def hashed_words(texts: list[bytes]) -> list[np.ndarray]:
    """Encode each text as an array of packed word and stem hashes, the model's input format."""
    words = Words(texts, ALPHANUMERIC_WORD, lower=True, split_symbols=True)
    stem_hashes = words.hash_spans(
        words.starts, np.minimum(words.starts + _STEM_BYTES, words.ends)
    )
    packed_hashes = words.hashes() << np.uint64(32) | stem_hashes >> np.uint64(32)
    return np.split(packed_hashes, words.first[1:-1])


def _split_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (words >> np.uint64(32)).astype(np.uint32), words.astype(np.uint32)


def _encode(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Return each text's deduplication signature and encoded words.

    The signature is the maximum five-word shingle hash, which near duplicates usually share.
    """
    encoded = hashed_words(texts)
    signatures = [
        window_hashes(words, min(5, len(words))).max(initial=0) for words in encoded
    ]
    return np.array(signatures, np.uint64) >> np.uint64(1), [
        words.tobytes() for words in encoded
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
