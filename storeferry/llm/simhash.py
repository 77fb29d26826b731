"""Near-duplicate detection with SimHash and an inverted index on fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
byte positions. Fingerprints are indexed by byte position and value. Candidate pairs within each
posting list are filtered by their number of matching bytes, then verified by Hamming distance.

A single byte has only 256 values, so larger corpora use composite index keys of up to ``8 - d``
bytes. This is equivalent to intersecting the posting lists in advance and loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import annotate, prepare_workers
from storeferry.llm.frames import pack_rows, get_shuffle_partitions
from storeferry.llm.groups import (
    UnionFind,
    spanning_edges,
    assign_tiles,
    with_connected_components,
)
from storeferry.llm.words import Words, lengths_to_offsets
from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import get_top_n_per_group
from storeferry.sources.files import Snapshot

SEED = 42
_BYTE_POSITIONS = 8
_POSTING_LIST_KEYS = ["positions", "bytes", "low", "high"]
_LOWEST_BITS = np.uint64(0x0101010101010101)


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``fingerprint``, a long with the bits set in more than half of the shingles' XXH64 hashes.

    Each shingle is ``shingle`` lowercased words of ``text`` joined by spaces. Repeated shingles
    count every time. Shorter texts form a single shingle, and texts that are null or contain no
    words get a fingerprint of zero.
    """
    return annotate(
        docs,
        "fingerprint long",
        lambda texts: [_compute_fingerprints(texts, shingle)],
        "text",
    )


def simhash_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, **index_options
) -> DataFrame:
    """Assign documents to near-duplicate groups, returning one row per input row.

    Output columns are ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` (the group's smallest
    fingerprint), ``component_id`` (its smallest ID) and ``component_size``. Fingerprints are
    deduplicated before indexing, so exact duplicates add no comparisons. All texts without words
    are duplicates of each other. Rows with null or duplicate IDs are grouped by text as usual;
    ``component_id`` is null if every ID in the group is null. Extra input columns are ignored,
    and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fingerprints = Snapshot(
        with_fingerprints(texts, shingle).drop("text"), "fingerprints"
    ).rows
    distinct_fingerprints = fingerprints.groupBy(
        F.col("fingerprint").alias("node")
    ).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = Snapshot(distinct_fingerprints, "nodes")
    edges = fingerprint_edges(
        nodes.rows.select("node"), nodes.count, distance, **index_options
    )
    groups = with_connected_components(nodes.rows, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    return skew_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ID.

    Ties, including between null IDs, are broken by text hash. All columns are preserved.
    """
    duplicates = simhash_groups(docs, shingle, distance).where("component_size > 1")
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    members = duplicates.select(
        F.struct("doc_id", "text_hash").alias("key"), "group", has_min_id
    )
    members = Snapshot(members.distinct(), "members").lookup()

    rows = pack_rows(
        docs, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    )
    canonical = get_top_n_per_group(
        rows.join(members.where("leads"), "key"), ["group"], ["key"], 1
    )
    return (
        rows.join(members, "key", "left_anti")
        .select("row.*")
        .union(canonical.select("row.*"))
    )


def fingerprint_edges(
    fingerprints: DataFrame,
    count: int,
    distance: int,
    list_length: int = 64,
    part_size: int = 1024,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``distance`` bits.

    ``count`` is the number of distinct fingerprints. Index keys use enough bytes to reduce the
    average posting list to ``list_length``. Lists that still exceed ``part_size``, such as those
    for a large cluster of near duplicates, are split into tiles.
    """
    if not 0 <= distance < _BYTE_POSITIONS:
        raise ValueError("beyond seven differing bits no byte is sure to be shared")
    prepare_workers(fingerprints.sparkSession)
    key_sizes = range(1, _BYTE_POSITIONS - distance + 1)
    key_size = next(
        (size for size in key_sizes if count <= list_length * 256**size), key_sizes[-1]
    )

    # A near-duplicate pair matches in at least `key_size` of its first `key_size + distance` bytes.
    masks = [
        _byte_mask(positions)
        for positions in combinations(range(key_size + distance), key_size)
    ]
    postings = fingerprints.toDF("fingerprint").withColumn(
        "positions", F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
    )
    postings = postings.withColumn("bytes", F.expr("fingerprint & positions"))

    part_counts = postings.groupBy("positions", "bytes").agg(
        F.ceil(F.count("*") / part_size).alias("n")
    )
    oversized_lists = Snapshot(part_counts.where("n > 1"), "long-lists")
    num_parts = F.coalesce("n", F.lit(1))
    tiled = (
        postings.join(oversized_lists.lookup(), ["positions", "bytes"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), num_parts).cast("int"))
        .select(
            "fingerprint",
            "positions",
            "bytes",
            "part",
            assign_tiles(F.col("part"), num_parts, num_parts),
        )
    )
    posting_lists = tiled.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), *_POSTING_LIST_KEYS
    )
    verify = partial(_iter_verified_edges, distance=distance)
    return posting_lists.sortWithinPartitions(*_POSTING_LIST_KEYS).mapInArrow(
        verify, "node long, root long"
    )


def _compute_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    words = Words(texts, lower=True)
    joined_text, starts = words.spaced()
    first_words = np.flatnonzero((words.remaining >= shingle) | (words.positions == 0))
    ends = starts[first_words + np.minimum(words.remaining[first_words], shingle)] - 1
    shingles = map(
        joined_text.__getitem__, map(slice, starts[first_words].tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )

    counts = np.bincount(words.owners[first_words], minlength=len(texts))
    fingerprints = np.zeros(len(texts), np.int64)
    if len(hashes):
        fingerprints[counts > 0] = _majority_bits(hashes, counts[counts > 0])
    return fingerprints


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each segment of hashes, given segment lengths in ``counts``.

    Each 64-bit addition updates eight one-byte counters, so hashes are summed in chunks of at
    most 255 to avoid overflow.
    """
    segment_starts = lengths_to_offsets(counts)[:-1]
    chunk_starts = np.union1d(segment_starts, np.arange(0, len(hashes), 255))
    lanes = [
        np.add.reduceat(hashes >> np.uint64(bit) & _LOWEST_BITS, chunk_starts)
        for bit in range(8)
    ]
    bit_counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(
        -1, 64
    )
    bit_counts = np.add.reduceat(
        bit_counts, np.searchsorted(chunk_starts, segment_starts), dtype=np.int64
    )
    return np.packbits(2 * bit_counts > counts[:, None], bitorder="little").view("<i8")


def _byte_mask(positions: Iterable[int]) -> int:
    mask = bytes(0xFF * (position in positions) for position in range(_BYTE_POSITIONS))
    return int.from_bytes(mask, "little", signed=True)


def _iter_verified_edges(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted posting lists, buffering each batch's last list until it is complete."""
    pending = None
    for batch in batches:
        postings = batch if pending is None else pa.concat_batches([pending, batch])
        keys = np.stack([postings[name].to_numpy() for name in _POSTING_LIST_KEYS])
        starts = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        yield _verify_candidate_pairs(postings[: starts[-1]], starts, distance)
        pending = postings[starts[-1] :]
    if pending is not None:
        yield _verify_candidate_pairs(pending, np.array([0, len(pending)]), distance)


def _verify_candidate_pairs(
    postings: pa.RecordBatch, offsets: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Return spanning edges for the candidate pairs within the Hamming distance threshold.

    Comparisons are vectorised across posting lists: each iteration checks rows ``lag`` apart.
    """
    fingerprints = postings["fingerprint"].to_numpy()
    parts = postings["part"].to_numpy()
    is_diagonal_tile = postings["low"].to_numpy() == postings["high"].to_numpy()
    list_ends = np.repeat(offsets[1:], np.diff(offsets))
    union_find = UnionFind(len(fingerprints))
    indices, lag = np.arange(len(fingerprints)), 1
    while len(indices := indices[indices + lag < list_ends[indices]]):
        candidates = indices[
            is_diagonal_tile[indices] | (parts[indices] != parts[indices + lag])
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + lag]).view(
            np.uint64
        )
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        passes_filter = matching_bytes >= _BYTE_POSITIONS - distance
        matches = candidates[passes_filter][
            np.bitwise_count(diff_bits[passes_filter]) <= distance
        ]
        union_find.link(matches, matches + lag)
        lag += 1
    is_non_root = union_find.roots != np.arange(len(fingerprints))
    return spanning_edges(
        fingerprints[is_non_root], fingerprints[union_find.roots[is_non_root]]
    )
