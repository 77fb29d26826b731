"""A hashed maximum-entropy language model with a class-factored softmax.

    P(token | context) = P(class | context) * P(subclass | class, context) * ...
                         * P(token | innermost class, context)

Each distinct training token has its own output id, and one extra id is reserved for unknown tokens.
Outputs are binned by frequency into nested classes, with as many levels as the vocabulary needs and
rarer tokens at deeper levels. Each level's softmax uses the add-one smoothed unigram model as its
prior and adds a row of weights, looked up by feature hashing, for each n-gram and skip-gram feature
of the context. The weight tables grow with the square root of the number of training tokens.

Training runs for one epoch, split into a few steps. In each step, tasks run gradient descent on
their shards from the same initial weights, and their deltas are averaged in a shuffle. The weights
are kept in scratch storage and are only read and written by tasks.
"""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import (
    CHUNK_BYTES,
    annotate,
    resolve_file_system,
    group_into_lists,
    prepare_workers,
    text_chunks,
)
from storeferry.llm.words import Words, lengths_to_offsets
from storeferry.operators.ranking import with_row_numbers
from storeferry.sources.files import Folder, Snapshot, create_scratch_folder

_END_TOKEN = 0
_OUTPUT_DTYPE = np.dtype("<u4")
_DELTA_DTYPE = np.dtype("<f2")
_MINIBATCH_SIZE = 2048
_BLOCK_ROWS = 4096
_COUNT_CHUNK_SIZE = 2 * CHUNK_BYTES
_TRAIN_CHUNK_BYTES = CHUNK_BYTES // 2
_DELTA_SCHEMA = "block int, counts binary, changes binary"
_ENCODED_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, tail array<long>, outputs binary"
)


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    The root softmax has size ``classes`` and each deeper one has size ``class_size``. Each feature
    is a tuple of lookback distances; the defaults are a bigram, a trigram and a skip bigram. Per
    level, a feature gets ``table_growth * sqrt(training tokens reaching that level)`` rows, with a
    minimum of ``2 ** table_bits``. Up to ``head_tokens`` of the most frequent tokens are broadcast,
    and the rest are looked up with a join.
    """

    classes: int = 48
    class_size: int = 48
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    table_bits: int = 14
    learning_rate: float = 1.5
    damping: float = 16.0
    steps: int = 3
    shard_tokens: int = 4_000_000
    head_tokens: int = 1 << 19
    table_growth: float = 4.0


class Vocabulary:
    """An index of the most frequent (head) tokens, plus a histogram of all training token counts.

    A token's output id is its rank by descending count. The id after the last rank is reserved for
    unknown tokens.
    """

    def __init__(self, ranked_df: DataFrame, config: ModelConfig):
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = sorted(ranked_df.groupBy("n").count().collect(), reverse=True)
        self._counts, self._repeats = np.array(histogram, np.int64).reshape(-1, 2).T
        self.distinct, self.tokens = int(self._repeats.sum()), int(
            self._counts @ self._repeats
        )
        if self.distinct >= np.iinfo(_OUTPUT_DTYPE).max:
            raise ValueError(
                f"{self.distinct} distinct tokens cannot be numbered in 32 bits"
            )

        head = (
            ranked_df.where(F.col("output") < config.head_tokens)
            .toArrow()
            .sort_by("output")
        )
        self._ranks = pd.Index(head["token"].to_numpy())
        self._log_counts = np.append(np.log10(head["n"].to_numpy() + 1), 0)

    @property
    def mass(self) -> int:
        """The add-one smoothing denominator, including one count for unknown tokens."""
        return self.tokens + self.distinct + 1

    def untrained_model(self, config: ModelConfig) -> MaxEntModel:
        probs = np.append(self._counts + 1, 1) / self.mass
        return MaxEntModel(probs, config, np.append(self._repeats, 1), self.tokens)

    def encode(self, texts: list[bytes]) -> tuple:
        """Encode texts as the columns of ``_ENCODED_SCHEMA``.

        Tokens outside the head are encoded as unknown and listed in ``tail`` for a later lookup.
        """
        tokens, lengths = _tokenize(texts)
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        offsets = lengths_to_offsets(lengths)
        ranks = self._ranks.get_indexer(tokens)
        in_tail = ranks < 0
        outputs = np.where(in_tail, self.distinct, ranks).astype(_OUTPUT_DTYPE)
        return (
            lengths,
            lengths - np.bincount(text_idx[in_tail], minlength=len(texts)),
            np.add.reduceat(self._log_counts[ranks], offsets[:-1]),
            group_into_lists(text_idx[in_tail], len(texts), tokens[in_tail]),
            [part.tobytes() for part in np.split(outputs, offsets[1:-1])],
        )


class HashedSoftmax:
    """A softmax whose logits are a row of fixed log priors plus one row of weights per feature."""

    def __init__(self, probs: np.ndarray, rows: int):
        self.priors = np.log(
            np.maximum(probs, 1e-30) / probs.sum(1, keepdims=True).clip(1e-30)
        )
        self.priors = self.priors.astype(np.float32)
        self.rows, self.width = rows, probs.shape[1]

    @cached_property
    def weights(self) -> np.ndarray:
        """The weight table, allocated lazily so an untrained model is cheap to send to tasks."""
        return np.zeros((self.rows, self.width), np.float32)

    @cached_property
    def seen(self) -> np.ndarray:
        return np.zeros(self.rows, np.int64)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 32-bit hashes to weight table rows, using a separate row range for each feature."""
        size = self.rows // len(hashes)
        return (hashes.astype(np.int64) * size >> 32) + size * np.arange(len(hashes))[
            :, None
        ]

    def gains(
        self, rows: np.ndarray, prior_rows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each target's predicted probability to its prior."""
        exp_logits, normalizers = self._odds(rows, prior_rows)
        target_probs = exp_logits[np.arange(len(targets)), targets] / normalizers
        return np.log(target_probs) - self.priors[prior_rows, targets]

    def learn(
        self,
        rows: np.ndarray,
        prior_rows: np.ndarray,
        targets: np.ndarray,
        config: ModelConfig,
    ) -> None:
        """Apply one gradient step.

        Each row's learning rate decays with how often it has been seen, including in this batch.
        """
        gradient, normalizers = self._odds(rows, prior_rows)
        gradient /= -normalizers[:, None]
        gradient[np.arange(len(targets)), targets] += 1
        row_dtype = np.dtype((np.void, self.weights.strides[0]))
        for feature_rows in rows:
            unique_rows, counts, sums = _sum_by_row(feature_rows, gradient)
            self.seen[unique_rows] = seen = self.seen[unique_rows] + counts
            rate = config.learning_rate / np.sqrt(seen + config.damping)
            sums *= np.minimum(rate, 1 / counts, dtype=np.float32)[:, None]
            sums += self.weights.take(unique_rows, axis=0)
            self.weights.view(row_dtype).put(unique_rows, sums.view(row_dtype))

    def _odds(
        self, rows: np.ndarray, prior_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = self.priors.take(prior_rows, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        exp_logits = np.exp(logits, out=logits)
        return exp_logits, exp_logits @ np.ones(exp_logits.shape[1], np.float32)


class Level:
    """One level of the class hierarchy.

    Its slots hold ``leaves`` outputs followed by the next level's classes, and every ``width``
    consecutive slots form one class. Slot probabilities are run-length encoded, so long runs of
    equally rare tokens share a single row of priors.
    """

    def __init__(self, probs: np.ndarray, repeats: np.ndarray, leaves: int, width: int):
        self.leaves, self.width = leaves, width
        offsets = lengths_to_offsets(repeats)
        self.run_bounds = np.union1d(offsets // width, -(-offsets // width))
        slots = self.run_bounds[:-1, None] * width + np.arange(width)
        self.shares = np.append(probs, 0)[np.searchsorted(offsets, slots, "right") - 1]

    def runs_of(self, classes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.run_bounds, classes, "right") - 1


class MaxEntModel:
    """A hierarchical softmax with one layer per class level, ordered deepest first.

    Each probability in ``output_probs`` applies to ``repeats`` consecutive outputs. The weight
    tables are sized for ``tokens`` training tokens.
    """

    def __init__(
        self,
        output_probs: np.ndarray,
        config: ModelConfig,
        repeats: np.ndarray | int = 1,
        tokens: int = 0,
    ):
        if (
            min(config.classes, config.class_size) < 2
            or (config.classes | config.class_size) & 1
        ):
            raise ValueError("the softmaxes need positive, even sizes")
        repeats = np.broadcast_to(repeats, output_probs.shape)
        depths = _compute_class_depths(output_probs, repeats, config)
        self.design = config
        self.levels = []
        self.layers = []
        class_probs = np.zeros(0)
        class_repeats = np.zeros(0, np.int64)
        for depth in range(depths.max(), -1, -1):
            at_depth = depths == depth
            level = Level(
                np.append(output_probs[at_depth], class_probs),
                np.append(repeats[at_depth], class_repeats),
                int(repeats[at_depth].sum()),
                config.class_size if depth else config.classes,
            )
            class_probs = level.shares.sum(1)
            class_repeats = np.diff(level.run_bounds)
            target_rows = config.table_growth * math.sqrt(
                tokens * (class_probs @ class_repeats)
            )
            rows = max(math.ceil(target_rows), 1 << config.table_bits)
            self.levels.append(level)
            self.layers.append(HashedSoftmax(level.shares, len(config.features) * rows))

    def gains(self, encoded: list[bytes]) -> np.ndarray:
        """Return each text's log10 likelihood ratio against the unigram model."""
        totals = np.zeros(len(encoded))
        for layer, text_idx, *examples in self._examples(encoded):
            for batch in (
                slice(i, i + _MINIBATCH_SIZE)
                for i in range(0, len(text_idx), _MINIBATCH_SIZE)
            ):
                log_ratios = layer.gains(*(column[..., batch] for column in examples))
                totals += np.bincount(text_idx[batch], log_ratios, len(encoded))
        return totals / math.log(10)

    def learn(self, encoded: list[bytes]) -> None:
        """Train on encoded texts, using strided minibatches so that each one mixes many texts."""
        for layer, text_idx, *examples in self._examples(encoded):
            stride = math.ceil(len(text_idx) / _MINIBATCH_SIZE)
            for start in range(stride):
                layer.learn(
                    *(c[..., start::stride].copy() for c in examples), self.design
                )

    def _examples(self, encoded: list[bytes]) -> Iterator[tuple]:
        """Yield each layer with its tokens' text indices, feature rows, prior rows and targets."""
        outputs = np.frombuffer(b"".join(encoded), _OUTPUT_DTYPE)
        lengths = [len(text) // _OUTPUT_DTYPE.itemsize for text in encoded]
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(outputs)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )

        contexts = np.zeros((len(self.design.features), len(outputs)), np.uint32)
        for context, distances in zip(contexts, self.design.features):
            for distance in distances:
                _update_hashes(
                    context, (np.roll(outputs, distance) + 1) * (positions >= distance)
                )

        end = sum(level.leaves for level in self.levels)
        token_idx = np.zeros(0, np.int64)
        classes = np.zeros(0, np.uint32)
        for level, layer in zip(self.levels, self.layers):
            start = end - level.leaves
            leaf_idx = np.flatnonzero((outputs >= start) & (outputs < end))
            slots = np.append(outputs[leaf_idx] - start, classes + level.leaves)
            token_idx = np.append(leaf_idx, token_idx)
            end = start
            classes, targets = np.divmod(slots, level.width)
            hashes = contexts.take(token_idx, axis=1)
            _update_hashes(hashes, classes)
            yield layer, text_idx[token_idx], layer.rows_of(hashes), level.runs_of(
                classes
            ), targets

    def blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of the counts and weights, split into the blocks used to average deltas."""
        return [
            (
                layer.seen[start : start + _BLOCK_ROWS],
                layer.weights[start : start + _BLOCK_ROWS],
            )
            for layer in self.layers
            for start in range(0, len(layer.seen), _BLOCK_ROWS)
        ]


class StoredModel:
    """A model persisted as one file per weight block updated by training."""

    def __init__(self, untrained: MaxEntModel, files: dict[int, str]):
        self.untrained, self.files = untrained, files
        self.shapes = [
            (min(_BLOCK_ROWS, layer.rows - start), layer.width)
            for layer in untrained.layers
            for start in range(0, layer.rows, _BLOCK_ROWS)
        ]

    def load(self) -> MaxEntModel:
        model = copy.deepcopy(self.untrained)
        for block, (seen, weights) in enumerate(model.blocks()):
            seen[:], weights[:] = self.read_block(block)
        return model

    @cached_property
    def loaded(self) -> MaxEntModel:
        """The loaded model, cached so that all batches in a task share one copy."""
        return self.load()

    def read_block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        rows, width = self.shapes[block]
        if block not in self.files:
            return np.zeros(rows, np.int64), np.zeros((rows, width), np.float32)
        fs, path = resolve_file_system(self.files[block])
        with fs.open_input_stream(path) as file:
            content = file.read()
        seen = np.frombuffer(content, np.int64, rows)
        return seen, np.frombuffer(content, np.float32, offset=seen.nbytes).reshape(
            rows, width
        )

    @staticmethod
    def write_block(folder: str, seen: np.ndarray, weights: np.ndarray) -> str:
        """Write a block and return its URI, which is unique so task attempts cannot collide."""
        uri = f"{folder}/{uuid.uuid4().hex}"
        fs, path = resolve_file_system(uri)
        with fs.open_output_stream(path) as file:
            file.write(seen.tobytes() + weights.tobytes())
        return uri


def score_documents(
    docs: DataFrame, held_out: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Tokens are the lowercased words of ``text`` plus an end token, identified by 64-bit hashes.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, and the text's
    log10 probability under the add-one unigram model (``base_score``) and the trained model
    (``score``).

    Null or empty text yields only the end token. Rows where ``held_out`` is null are used for
    training. Rows are not deduplicated by id: each input row produces one output row and counts
    once in training. If there are no training rows, all scores are zero. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    df = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    train_df = df.where("NOT held_out").select("text")
    grouped = train_df.mapInArrow(_count_tokens, "token long, n long").groupBy("token")
    with Snapshot(grouped.agg(F.sum("n").alias("n")), "token-counts") as counts:
        token_ranks = with_row_numbers(
            counts.rows, "output", [-F.col("n"), "token"], after=-1
        )
        token_ranks = Snapshot(token_ranks, "token-ranks")
    vocabulary = Vocabulary(token_ranks.rows, config)

    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    head_df = annotate(
        df, _ENCODED_SCHEMA, lambda texts: vocab_bc.value.encode(texts), "text"
    )
    head_df = head_df.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    step = F.when(F.col("held_out"), -1).otherwise(F.pmod("key", F.lit(config.steps)))
    # Checkpoint the encoded texts (four bytes per token), partitioned by training step.
    with token_ranks, Snapshot(head_df, "encoded-heads") as head_checkpoint:
        encoded = _join_tail_tokens(
            head_checkpoint.rows, token_ranks.rows, vocabulary.distinct
        )
        encoded = encoded.withColumn("key", F.xxhash64("doc_id", "outputs"))
        encoded = Snapshot(
            encoded.withColumn("step", step), "encoded-texts", ["step"]
        ).rows

    model = _train(encoded, vocabulary, config)
    # Every task loads the weights, so amortize that over at least as many bytes of text.
    num_tasks = vocabulary.tokens // sum(map(math.prod, model.shapes))
    encoded = encoded.coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))
    scored = annotate(
        encoded, "gain double", lambda texts: [model.loaded.gains(texts)], "outputs"
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(vocabulary.mass)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _join_tail_tokens(
    head_df: DataFrame, ranked_df: DataFrame, unknown_id: int
) -> DataFrame:
    """Join tail tokens to the full vocabulary and update each text's output ids and totals."""

    def fill_tail(
        texts: list[bytes], positions: pa.Array, outputs: pa.Array
    ) -> list[list[bytes]]:
        filled = []
        for text, idx, tail_ids in zip(texts, positions, outputs):
            ids = np.frombuffer(text, _OUTPUT_DTYPE).copy()
            if idx.is_valid:
                ids[np.flatnonzero(ids == unknown_id)[idx.values.to_numpy()]] = (
                    tail_ids.values.to_numpy()
                )
            filled.append(ids.tobytes())
        return [filled]

    tail_df = (
        head_df.select("row_no", F.posexplode("tail").alias("place", "token"))
        .join(ranked_df, "token")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("tail_logs"),
            F.collect_list(F.struct("place", "output")).alias("found"),
        )
    )
    joined = head_df.drop("tail").join(tail_df, "row_no", "left")
    return annotate(
        joined, "whole binary", fill_tail, "outputs", "found.place", "found.output"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("tail_logs")).alias("log_counts"),
        F.col("whole").alias("outputs"),
    )


def _compute_class_depths(
    probs: np.ndarray, repeats: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Return each output's depth in the class hierarchy.

    An output that is ``class_size`` times rarer goes one level deeper. The probability threshold
    for the root softmax is raised until all outputs fit.
    """
    threshold = 1 / config.classes / config.class_size
    while True:
        depths = np.ceil(np.log(threshold / probs) / math.log(config.class_size))
        depths = np.maximum.accumulate(depths.clip(0).astype(np.int64))
        slots = 0
        for leaves in np.bincount(depths, repeats)[::-1]:
            slots = leaves + math.ceil(slots / config.class_size)
        if slots <= config.classes:
            return depths
        threshold *= 1.1


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.first[1:], _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique_counts(np.concatenate(buffer))), ["token", "n"]
        )

    buffer = []
    for batch in batches:
        for (texts,) in text_chunks(batch["text"]):
            buffer.append(_tokenize(texts)[0])
            if sum(map(len, buffer)) >= _COUNT_CHUNK_SIZE:
                yield count_buffered(buffer)
                buffer = []
    if buffer:
        yield count_buffered(buffer)


def _update_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    """Mix ``values`` into 32-bit hashes in place, so that the high bits depend on every input."""
    hashes ^= (hashes >> 15) + values
    hashes *= np.uint32(0x9E3779B1)


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group ``values`` by row index and return the unique rows with their counts and sums."""
    # Packing the row and its position into one sort key is several times faster than an argsort.
    keys = np.sort(rows << 32 | np.arange(len(rows)))
    rows, order = keys >> 32, keys & 0xFFFFFFFF
    is_last = np.append(rows[1:] != rows[:-1], True)
    last_idx = np.flatnonzero(is_last)
    duplicate_idx = np.flatnonzero(~is_last)
    groups = duplicate_idx - np.arange(len(duplicate_idx))
    unique_rows = rows[last_idx]
    counts = np.bincount(groups, minlength=len(last_idx)) + 1
    # Scatter-add costs the same per element for any dtype, so add float pairs as complex64.
    pairs = values.view(np.complex64)
    sums = pairs.take(order[last_idx], axis=0)
    flat_idx = groups[:, None] * pairs.shape[1] + np.arange(pairs.shape[1])
    np.add.at(
        sums.ravel(), flat_idx.ravel(), pairs.take(order[duplicate_idx], axis=0).ravel()
    )
    return unique_rows, counts, sums.view(np.float32)


def _train(
    encoded: DataFrame, vocabulary: Vocabulary, config: ModelConfig
) -> StoredModel:
    model, folders = StoredModel(vocabulary.untrained_model(config), {}), []
    num_shards = math.ceil(vocabulary.tokens / config.steps / config.shard_tokens)
    for step in range(config.steps if num_shards else 0):
        folders.append(create_scratch_folder(encoded.sparkSession, "weights"))
        model = _train_step(
            model, encoded.where(F.col("step") == step), num_shards, folders[-1]
        )
        in_use = {file.rpartition("/")[0] for file in model.files.values()}
        for folder in folders:
            if folder.uri not in in_use:
                folder.discard()
    return model


def _train_step(
    start: StoredModel, encoded: DataFrame, num_shards: int, folder: Folder
) -> StoredModel:
    """Train a copy of the model on each shard and write their weighted average to ``folder``.

    Each task shuffles deltas as large as the model. Where parallelism allows, a task gets enough
    shards for its input to exceed its deltas in size, so the shuffle grows no faster than the
    corpus.
    """
    delta_bytes = sum(map(math.prod, start.shapes)) * _DELTA_DTYPE.itemsize
    shard_bytes = start.untrained.design.shard_tokens * _OUTPUT_DTYPE.itemsize
    cores = encoded.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        num_shards / math.ceil(min(delta_bytes / shard_bytes, num_shards / cores))
    )
    folder.create()
    files_rdd = (
        encoded.select(
            F.pmod(F.hash("key"), F.lit(num_shards)).alias("shard"), "key", "outputs"
        )
        .repartitionById(num_tasks, F.col("shard"))
        .sortWithinPartitions("shard", "key")
        .mapInArrow(partial(_train_shards, start=start), _DELTA_SCHEMA)
        .repartitionById(min(num_tasks, len(start.shapes)), F.col("block"))
        .mapInArrow(
            partial(_apply_mean_deltas, start=start, folder=folder.uri),
            "block long, file string",
        )
        .rdd
    )
    files = dict(files_rdd.collect())
    files_rdd.cleanShuffleDependencies()
    return StoredModel(start.untrained, start.files | files)


def _train_shards(
    batches: Iterable[pa.RecordBatch], start: StoredModel
) -> Iterator[pa.RecordBatch]:
    """Train from ``start`` on each shard in a partition and yield the weighted mean deltas."""
    model = start.load()
    mean_deltas = copy.deepcopy(start.untrained).blocks()
    rows = (
        row
        for b in batches
        for row in zip(b["shard"].to_pylist(), b["outputs"].to_pylist())
    )
    for _, shard in groupby(rows, itemgetter(0)):
        for encoded in _chunk_shard(map(itemgetter(1), shard)):
            model.learn(encoded)
        for block, ((seen, weights), (total, mean)) in enumerate(
            zip(model.blocks(), mean_deltas)
        ):
            seen_before, weights_before = start.read_block(block)
            counts = seen - seen_before
            total += counts
            shard_fraction = np.divide(counts, total.clip(1), dtype=np.float32)
            mean += (weights - weights_before - mean) * shard_fraction[:, None]
            seen[:], weights[:] = seen_before, weights_before
    for block, (total, mean) in enumerate(mean_deltas):
        if total.any():
            yield _serialize_deltas(block, total, mean[total > 0])


def _chunk_shard(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Chunk a shard's texts by starting byte offset, regardless of input batch boundaries."""
    chunk, offset = [], 0
    for text in texts:
        chunk.append(text)
        full_chunks, offset = divmod(offset + len(text), _TRAIN_CHUNK_BYTES)
        if full_chunks:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _apply_mean_deltas(
    batches: Iterable[pa.RecordBatch], start: StoredModel, folder: str
) -> Iterator[pa.RecordBatch]:
    """Add the mean delta to each weight row and write the updated blocks to ``folder``.

    Each task's delta is weighted by how often that task saw the row.
    """
    totals = {}
    for batch in batches:
        for block, counts, deltas in zip(*batch.to_pydict().values()):
            counts, deltas = _deserialize_deltas(counts, deltas)
            if block not in totals:
                totals[block] = np.zeros_like(counts), np.zeros(
                    (len(counts), deltas.shape[1])
                )
            seen, sums = totals[block]
            seen += counts
            sums[counts > 0] += deltas * counts[counts > 0, None]
    for block, (counts, sums) in totals.items():
        seen, weights = start.read_block(block)
        mean = (sums / counts.clip(1)[:, None]).astype(_DELTA_DTYPE)
        file = start.write_block(folder, seen + counts, weights + mean)
        yield pa.record_batch([[block], [file]], ["block", "file"])


def _serialize_deltas(
    block: int, counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.array([block], np.int32),
        [counts.tobytes()],
        [deltas.astype(_DELTA_DTYPE).tobytes()],
    ]
    return pa.record_batch(columns, ["block", "counts", "changes"])


def _deserialize_deltas(counts: bytes, deltas: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(counts, np.int64)
    deltas = np.frombuffer(deltas, _DELTA_DTYPE).astype(np.float32)
    return counts, deltas.reshape(np.count_nonzero(counts), -1)
