"""Substring deduplication using anchors sampled with a difference cover.

A difference cover is a set of residues whose pairwise differences include every residue modulo
the period. For any two occurrences of a passage, some shift smaller than the period therefore
aligns both with cover positions. Short windows (anchors) are hashed only at those positions, and
every repeated window contains a repeated anchor. Repeated anchors are then extended to full
windows and compared. Both stages group by hash without generating pairs, so their cost is linear
in the number of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import (
    annotate,
    group_into_lists,
    prepare_workers,
    text_chunks,
)
from storeferry.llm.frames import get_shuffle_partitions
from storeferry.llm.words import (
    Words,
    combine_hashes,
    lengths_to_offsets,
    mix64,
    window_hashes,
)

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Anchors are shuffled with 32-bit hashes, since a collision only costs an extra extension.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("key", "<i8"), ("position", "<i4")])
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("key", "<i8"), ("position", "<i4")])
_LOCATION_DTYPE = np.dtype([("key", "<i8"), ("position", "<i4")])
_BLOCK_SCHEMA = "bucket int, records binary"
_SPANS_SCHEMA = "key long, stretches array<struct<first_word: int, end_word: int>>"
_KNOWN_REPEAT = 0
_MAX_BUFFERED_OCCURRENCES = 500_000

WindowSelector = Callable[..., tuple[Words, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DifferenceCover:
    """The sparsest difference cover whose anchors span at least 40% of the window length."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if period - 1 <= 0.6 * self.window
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def anchors(self, texts: list[bytes]) -> tuple:
        words = Words(texts)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        in_bounds = (words.remaining >= self.anchor) & (
            words.positions + words.remaining >= self.window
        )
        return _hash_windows(
            words, in_cover[words.positions % self.period] & in_bounds, self.anchor
        )

    def extensions(self, texts: list[bytes], spans: pa.Array) -> tuple:
        """Hash the full windows that start in the spans leading up to repeated anchors."""
        words = Words(texts)
        in_bounds = words.remaining >= self.window
        return _hash_windows(words, _span_mask(words, spans) & in_bounds, self.window)

    def remove(self, texts: list[bytes], spans: pa.Array) -> tuple:
        words = Words(texts)
        is_removed = _span_mask(words, spans)
        joined_text, starts = words.spaced()
        lengths = np.diff(starts)
        retained_bytes = np.frombuffer(joined_text, np.uint8)[
            np.repeat(~is_removed, lengths)
        ].tobytes()
        offsets = lengths_to_offsets(lengths * ~is_removed)[words.first].tolist()
        cleaned_texts = [
            retained_bytes[start:end][:-1].decode(errors="replace")
            for start, end in pairwise(offsets)
        ]
        return words.counts, words.totals(is_removed).astype(np.int64), cleaned_texts


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words, unchanged and
    joined by single spaces) and ``removed`` (spans of word indices). All occurrences are removed,
    including repeats within a document, and duplicates are detected on the original input. Null
    and empty texts have no words. Each input row produces one output row regardless of its ID;
    duplicate rows count as repeated text. Extra input columns are ignored.

    Texts are shuffled once, and all three passes reuse that shuffle. Hashes are partitioned into
    one bucket per ``bucket_bytes`` of text, and each task loads one bucket at a time. Windows are
    considered equal if they share both a 64-bit hash and a bucket. A second hash determines the
    bucket, so collision resistance grows with the corpus.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    cover = DifferenceCover(window)
    prepare_workers(spark)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    buckets = num_partitions * max(
        1, round(total_bytes / bucket_bytes / num_partitions)
    )

    # Every pass reads all three columns, because column pruning would prevent shuffle reuse.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    texts = texts.repartition(num_partitions, "key")

    candidate_spans = _find_repeated_spans(
        texts, cover.anchors, _ANCHOR_DTYPE, buckets, range(1 - cover.period, 1)
    )
    candidates = texts.join(candidate_spans.hint("shuffle_hash"), "key")
    repeated_spans = _find_repeated_spans(
        candidates, cover.extensions, _WINDOW_DTYPE, buckets, range(window)
    )
    texts_with_spans = texts.join(repeated_spans.hint("shuffle_hash"), "key", "left")
    output_schema = "n_words long, n_removed long, text string"
    cleaned = annotate(
        texts_with_spans, output_schema, cover.remove, "text", "stretches"
    )
    return cleaned.withColumn("removed", F.coalesce("stretches", F.array())).drop(
        "key", "stretches"
    )


def _find_repeated_spans(
    texts: DataFrame,
    select: WindowSelector,
    record: np.dtype,
    buckets: int,
    reach: range,
) -> DataFrame:
    """Return, per text ``key``, the word spans within ``reach`` of a repeated window's start."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)

    def shuffle_by_bucket(df: DataFrame, bucket_fn: Callable) -> DataFrame:
        blocks = df.mapInArrow(
            partial(bucket_fn, record=record, buckets=buckets), _BLOCK_SCHEMA
        )
        return blocks.repartitionById(
            num_partitions, F.col("bucket")
        ).sortWithinPartitions("bucket")

    repeats = shuffle_by_bucket(
        shuffle_by_bucket(texts, partial(_bucket_batches, select=select)), _find_repeats
    )
    spans = repeats.mapInArrow(partial(_merge_into_spans, reach=reach), _SPANS_SCHEMA)
    return spans.repartition(num_partitions, "key")


def _hash_windows(words: Words, start_mask: np.ndarray, width: int) -> tuple:
    """Return the words, window start indices and two hashes per window, derived from its halves."""
    starts = np.flatnonzero(start_mask)
    half_hashes = window_hashes(words.hashes(), width - width // 2)
    left = half_hashes[starts]
    right = half_hashes[starts + width // 2]
    return (
        words,
        starts,
        combine_hashes(left, right),
        combine_hashes(mix64(right), left),
    )


def _bucket_batches(
    batches: Iterable[pa.RecordBatch],
    select: WindowSelector,
    record: np.dtype,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    record_buffer, key_buffer = [], []
    for batch in batches:
        extra_columns = batch.drop_columns(["key", "doc_id", "text"]).columns
        for texts, keys, *extra_args in text_chunks(
            batch["text"], batch["key"], *extra_columns
        ):
            words, starts, hashes, partition_keys = select(texts, *extra_args)
            records = np.empty(len(starts), record)
            records["hash"] = np.maximum(
                hashes.astype(record["hash"]), _KNOWN_REPEAT + 1
            )
            records["key"], records["position"] = (
                keys.to_numpy()[words.owners[starts]],
                words.positions[starts],
            )
            record_buffer.append(records)
            key_buffer.append(partition_keys)
            if sum(map(len, record_buffer)) >= _MAX_BUFFERED_OCCURRENCES:
                yield _partition_by_window(
                    np.concatenate(record_buffer), np.concatenate(key_buffer), buckets
                )
                record_buffer, key_buffer = [], []
    if record_buffer:
        yield _partition_by_window(
            np.concatenate(record_buffer), np.concatenate(key_buffer), buckets
        )


def _partition_by_window(
    records: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Assign identical windows to the same bucket.

    Two occurrences in a bucket are enough to detect a repeat. Further occurrences are flagged as
    known repeats and partitioned by text key, so a passage shared by all documents causes no skew.
    """
    order = np.argsort(partition_keys)
    sorted_keys = partition_keys[order]
    known_repeats = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
    records["hash"][known_repeats] = _KNOWN_REPEAT
    partition_keys[known_repeats] = records["key"][known_repeats].view(np.uint64)
    return _blocks(records, partition_keys, buckets)


def _blocks(
    records: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into one binary row per bucket to avoid Spark's per-row overhead."""
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, sizes = np.unique(bucket_ids[order], return_counts=True)
    offsets = lengths_to_offsets(sizes * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    blocks = pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers)
    return pa.record_batch({"bucket": unique_ids.astype(np.int32), "records": blocks})


def _iter_buckets(
    batches: Iterable[pa.RecordBatch], record: np.dtype
) -> Iterator[np.ndarray]:
    """Yield one record array per bucket. Input blocks must be sorted by bucket."""
    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    for _, bucket_blocks in groupby(blocks, itemgetter(0)):
        yield np.frombuffer(b"".join(records for _, records in bucket_blocks), record)


def _find_repeats(
    batches: Iterable[pa.RecordBatch], record: np.dtype, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the locations of repeated windows in each bucket, rebucketed by text key."""
    for records in _iter_buckets(batches, record):
        order = np.argsort(records["hash"])
        hashes = records["hash"][order]
        is_repeated = hashes == _KNOWN_REPEAT
        equals_next = hashes[1:] == hashes[:-1]
        is_repeated[1:] |= equals_next
        is_repeated[:-1] |= equals_next
        locations = records.take(np.sort(order[is_repeated]))[
            list(_LOCATION_DTYPE.names)
        ].astype(_LOCATION_DTYPE)
        yield _blocks(locations, locations["key"].view(np.uint64), buckets)


def _merge_into_spans(
    batches: Iterable[pa.RecordBatch], reach: range
) -> Iterator[pa.RecordBatch]:
    for locations in _iter_buckets(batches, _LOCATION_DTYPE):
        text_indices, keys = pd.factorize(locations["key"])
        # Pack the text index into the high 32 bits so that spans never merge across texts.
        packed_positions = np.sort(text_indices << 32 | locations["position"])
        is_start = np.diff(packed_positions, prepend=-1 << 32) > len(reach)
        first_pos, last_pos = (
            packed_positions[mask].astype(np.int32)
            for mask in (is_start, np.roll(is_start, -1))
        )
        bounds = [(first_pos + reach.start).clip(0), last_pos + reach.stop]
        spans = pa.StructArray.from_arrays(bounds, ["first_word", "end_word"])
        spans_by_text = group_into_lists(
            packed_positions[is_start] >> 32, len(keys), spans
        )
        yield pa.record_batch({"key": keys, "stretches": spans_by_text})


def _span_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that fall within any of their text's spans."""
    text_offsets = np.repeat(
        words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.bincount(text_offsets + bound.to_numpy(), minlength=len(words) + 1)
        for bound in spans.flatten().flatten()
    )
    return np.cumsum(starts - ends)[:-1] > 0
