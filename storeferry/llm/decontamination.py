"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Documents and benchmark texts are normalised to lower-case words, which are the automaton's tokens,
so matches align with word boundaries. Each document is scanned once, without a shuffle, and the
matches are mapped back to character offsets in the original text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.automaton import ROOT, UNKNOWN, Automaton
from storeferry.llm.batches import annotate, group_into_lists
from storeferry.llm.frames import column, pack_rows, unpack_rows
from storeferry.llm.words import ALPHANUMERIC_WORD, Words, lengths_to_offsets
from storeferry.operators.ranking import with_running_totals
from storeferry.sources.files import Snapshot

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_FIELDS = f"""
    n_words long, n_hit long, contaminated boolean, item_ids array<string>,
    hits array<struct<{", ".join(f"{name}: long" for name in _SPAN_FIELDS)}>>
"""


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 10 << 20,
) -> DataFrame:
    """Flag the words in each document's ``text`` that match a window of a benchmark item.

    A window is an n-gram of ``window`` words from one of the benchmark's ``text_cols``, such as a
    question and an answer; a shorter text is a single window. Adds or overwrites ``n_words``,
    ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings) and ``hits`` (maximal spans of
    matched words, as word and character offsets with exclusive ends).

    Null and empty texts have no words and match nothing; an empty benchmark also matches nothing.
    Each input row, including duplicates, yields one output row. Items that share an ``item_id``
    count once; an item with a null id still matches but is not listed.

    An automaton takes about three times the size of its text per word of ``window``. A benchmark
    larger than ``automaton_bytes`` is split into shards of that size, each needing its own pass.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(column, text_cols))).alias("text"),
    ).where("text <> ''")

    first_shard_df, *remaining_shards = _parts(items_df, automaton_bytes)
    annotated_df = _scan(docs_df, first_shard_df, window)
    checkpoint = None
    for shard_df in remaining_shards:
        previous_checkpoint = checkpoint
        checkpoint = Snapshot(annotated_df, "contamination")
        if previous_checkpoint:
            previous_checkpoint.discard()
        annotated_df = _scan(checkpoint.rows, shard_df, window, "item_ids", "hits")
    return annotated_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    annotated_df = find_contamination(pack_rows(docs_df, "text"), benchmark_df, window)
    return unpack_rows(annotated_df.where("NOT contaminated"))


class WindowMatcher:
    """An Aho-Corasick matcher over all windows of a set of benchmark items."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ):
        self._vocabulary, token_ids, starts, lengths, text_indices = _build_windows(
            texts, window
        )
        self._automaton = Automaton(token_ids, starts, lengths)
        order = np.argsort(self._automaton.finals)
        self._finals = self._automaton.finals[order]
        self._owners = text_indices[order]
        self._item_ids = np.array(item_ids, object)

    def scan(
        self,
        texts: list[bytes],
        item_ids: pa.Array | None = None,
        hits: pa.Array | None = None,
    ) -> tuple:
        """Compute the result columns for ``texts``, merging in matches from previous passes."""
        words, tokens = _tokenize_and_normalise(texts)
        token_ids = (
            pc.add(pc.index_in(tokens, self._vocabulary), 1)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        # Separate texts with an UNKNOWN token so that a match cannot span two texts.
        positions = np.arange(len(words)) + words.owners
        delimited_ids = np.full(len(words) + len(texts), UNKNOWN, np.int32)
        delimited_ids[positions] = token_ids
        states = self._automaton.longest_matches(delimited_ids)[positions]
        last_words = np.flatnonzero(states != ROOT)
        states, ends = states[last_words], last_words + 1
        starts = ends - self._automaton.lengths(states)

        matched_ids = [
            set(ids)
            for ids in ([()] * len(texts) if hits is None else item_ids.to_pylist())
        ]
        matched_texts, split_points = np.unique(
            words.owners[last_words], return_index=True
        )
        for text_idx, text_states in zip(
            matched_texts, np.split(states, split_points[1:])
        ):
            matched_ids[text_idx] |= self._items_of(text_states)
        if hits is not None:
            offsets = words.first[hits.value_parent_indices().to_numpy()]
            starts = np.append(
                starts, offsets + hits.flatten().field("first_word").to_numpy()
            )
            ends = np.append(
                ends, offsets + hits.flatten().field("end_word").to_numpy()
            )

        text_indices, starts, ends = _merge_word_ranges(words, starts, ends)
        spans = [
            starts - words.first[text_indices],
            ends - words.first[text_indices],
            words.code_points(text_indices, words.starts[starts]),
            words.code_points(text_indices, words.ends[ends - 1]),
        ]
        n_hit = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
        merged_hits = group_into_lists(
            text_indices, len(texts), pa.StructArray.from_arrays(spans, _SPAN_FIELDS)
        )
        return (
            words.counts,
            n_hit,
            n_hit > 0,
            [sorted(ids) for ids in matched_ids],
            merged_hits,
        )

    def _items_of(self, states: np.ndarray) -> set[str]:
        """Return the ids of the items matched at these states, including shorter suffix matches."""
        matched_ids = set()
        while len(states := np.unique(states[states != ROOT])):
            starts, ends = (
                self._finals.searchsorted(states, side) for side in ("left", "right")
            )
            offsets = lengths_to_offsets(ends - starts)
            windows = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(
                offsets[-1]
            )
            matched_ids.update(self._item_ids[self._owners[windows]])
            states = self._automaton.shorter_matches(states)
        return matched_ids - {None}


@dataclass
class _BroadcastBenchmark:
    """Benchmark texts to broadcast; each Python worker builds the much larger automaton once."""

    item_ids: list[str | None]
    texts: list[bytes]
    window: int

    @cached_property
    def matcher(self) -> WindowMatcher:
        return WindowMatcher(self.item_ids, self.texts, self.window)


def _parts(items_df: DataFrame, limit: int) -> list[DataFrame]:
    text_bytes = F.octet_length("text").cast("long")
    num_shards = math.ceil((items_df.agg(F.sum(text_bytes)).first()[0] or 0) / limit)
    if num_shards <= 1:
        return [items_df]
    cumulative_df = with_running_totals(
        items_df, ["text", "item_id"], reached=text_bytes
    )
    shard_id = F.expr(f"(reached - 1) DIV {limit}")
    return [cumulative_df.where(shard_id == i) for i in range(num_shards)]


def _scan(
    docs_df: DataFrame, items_df: DataFrame, window: int, *previous_result_cols: str
) -> DataFrame:
    items = (
        items_df.select("item_id", F.col("text").cast("binary")).toArrow().to_pydict()
    )
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        _BroadcastBenchmark(*items.values(), window)
    )
    input_cols = "text", *previous_result_cols
    return annotate(
        docs_df,
        _FIELDS,
        lambda *chunk: broadcast.value.matcher.scan(*chunk),
        *input_cols,
    )


def _tokenize_and_normalise(texts: Sequence[bytes]) -> tuple[Words, pa.Array]:
    """Tokenize the texts and return the words along with their normalised forms."""
    words = Words(texts, ALPHANUMERIC_WORD, lower=True)
    token_bytes, offsets = words.spaced()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_bytes)]
    return words, pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _build_windows(texts: Sequence[bytes], window: int) -> tuple:
    """Return the vocabulary, the token ids, and each window's start, length and text index."""
    words, tokens = _tokenize_and_normalise(texts)
    encoded = tokens.dictionary_encode()
    starts = np.flatnonzero((words.remaining >= window) | (words.positions == 0))
    windows = starts, np.minimum(words.remaining[starts], window), words.owners[starts]
    return (
        encoded.dictionary,
        encoded.indices.to_numpy() + 1,
        *np.array(windows, np.int32),
    )


def _merge_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges per text; return text indices, starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.owners[starts]
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_new_range],
        starts[is_new_range],
        max_ends[np.roll(is_new_range, -1)],
    )
