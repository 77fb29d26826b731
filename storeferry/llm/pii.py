"""PII detection and redaction using regex patterns and a skip-chain CRF for names and secrets.

Often only one mention of a name is identifiable from context, as in "Dr. Halloway". Repeated and
similar tokens in a document therefore share context potentials and are connected by skip edges,
so message passing makes their labels agree regardless of distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import annotate
from storeferry.llm.crf import Graph, SkipChainCRF
from storeferry.llm.frames import pack_rows, unpack_rows, with_new_text
from storeferry.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from storeferry.llm.words import ALPHANUMERIC_WORD, Words, combine_hashes

LABELS = ("outside", "name", "secret")
KINDS = PATTERN_KINDS + LABELS[1:]

Example = tuple[str, Sequence[Span]]

_UPPER = 1
_LOWER = 2
_DIGIT = 4
_CAPITAL = 8
_ASSIGNS = 16
# Character class flags for every code point that UTF-8 encodes in one or two bytes.
_CHAR_FLAGS = np.array(
    [
        _UPPER * c.isupper()
        + _LOWER * c.islower()
        + _DIGIT * c.isdecimal()
        + _ASSIGNS * (c in "=:")
        for c in map(chr, range(0x800))
    ],
    np.uint8,
)
_LENGTH_BINS = [2, 3, 6, 10, 16]
_MAX_GAP = 4
_MIN_TEXTS_PER_CUE = 3


class Mentions:
    """Candidate entity tokens in a batch of texts, and the CRF graph over them.

    A token is a candidate if it is capitalised, mixes letters and digits, follows ``=`` or ``:``,
    or is one of the two tokens starting where one of ``cues`` predicts a name. ``add_similar``
    adds their other occurrences, ignoring case. All other tokens are fixed to the ``outside``
    label and only serve as features for their neighbours.
    """

    def __init__(self, texts: Sequence[bytes], cues: Sequence[pd.Index] = ()):
        self.words = words = Words(
            texts, ALPHANUMERIC_WORD, lower=True, split_symbols=True
        )
        self._hashes = words.hashes()
        self._traits = _traits(words)
        is_mixed_alnum = (self._traits & _DIGIT > 0) & (
            self._traits & (_UPPER | _LOWER) > 0
        )
        follows_assignment = np.roll(self._traits & _ASSIGNS > 0, 1) & (
            words.positions > 0
        )
        self._stands_out = is_candidate = (
            (self._traits & _CAPITAL > 0) | is_mixed_alnum | follows_assignment
        )
        for cue_index, keys in zip(cues, self.cue_keys()):
            hits = np.flatnonzero(cue_index.get_indexer(keys) >= 0)
            is_candidate[hits] = True
            is_candidate[hits[hits + 1 < words.first[words.owners[hits] + 1]] + 1] = (
                True
            )
        self._choose(np.flatnonzero(is_candidate))

    def cue_keys(self) -> list[np.ndarray]:
        """Return the hashes of each token, its preceding token and its preceding bigram."""
        lag1, lag2 = (
            np.roll(self._hashes, n) * (self.words.positions >= n) for n in (1, 2)
        )
        return [self._hashes, lag1, combine_hashes(lag2, lag1)]

    def add_similar(self, tokens: np.ndarray) -> bool:
        """Add ``tokens`` and all similar tokens as mentions, and return whether any were new."""
        doc_indices = self.words.owners
        previous_count = len(self.tokens)
        doc_tokens = np.flatnonzero(np.isin(doc_indices, doc_indices[tokens]))
        is_similar = (
            pd.Index(self._stems(tokens)).unique().get_indexer(self._stems(doc_tokens))
            >= 0
        )
        self._choose(np.union1d(self.tokens, doc_tokens[is_similar]))
        return len(self.tokens) > previous_count

    def _choose(self, tokens: np.ndarray) -> None:
        self.tokens, self.owners = tokens, self.words.owners[tokens]
        self.starts, self.ends = self.words.starts[tokens], self.words.ends[tokens]

    def continues(self) -> np.ndarray:
        """Flag mentions joined to the previous by one space, hyphen, apostrophe or underscore."""
        follows_separator = np.isin(self.words.original[self.starts - 1], list(b" -'_"))
        return follows_separator & (self.starts == np.roll(self.ends, 1) + 1)

    def graph(self) -> Graph:
        cases = (self._traits & ~np.uint8(_ASSIGNS)).astype(np.uint64)
        case = cases[self.tokens]
        word = self._hashes[self.tokens]
        shape = combine_hashes(
            case, np.searchsorted(_LENGTH_BINS, self.ends - self.starts, "right")
        )
        left_gap, right_gap = self._gaps()
        left_context = combine_hashes(self._nearby(self._hashes, -1), left_gap)
        # After a capitalised word, such as a given name, the cue is one token further back.
        intervening = np.where(self.continues(), self._nearby(cases, -1), left_context)
        context_features = [
            left_context,
            combine_hashes(self._nearby(self._hashes, -2), intervening),
            combine_hashes(self._nearby(self._hashes, 1), right_gap),
        ]
        prefix = self.words.hash_spans(
            self.starts, np.minimum(self.starts + 4, self.ends)
        )
        local_features = [
            case,
            shape,
            word,
            combine_hashes(shape, left_gap),
            combine_hashes(shape, np.where(case & np.uint64(_DIGIT), prefix, 0)),
            combine_hashes(combine_hashes(case, left_gap), self._nearby(cases, -1)),
            combine_hashes(combine_hashes(case, right_gap), self._nearby(cases, 1)),
            combine_hashes(case, self._nearby(self._hashes, -1)),
            combine_hashes(case, self._also_in_lower_case()),
            combine_hashes(case, self._stands_out[self.tokens]),
        ]
        features = np.stack(
            [
                combine_hashes(keys, i)
                for i, keys in enumerate(context_features + local_features)
            ]
        )

        groups = pd.factorize(self._stems(self.tokens))[0]
        cues = features[: len(context_features)].ravel()
        cue_groups = np.tile(groups, len(context_features))
        is_first = ~pd.Index(combine_hashes(cues, cue_groups)).duplicated()
        continuations = np.flatnonzero(self.continues())
        chain_edges = np.stack([continuations - 1, continuations])
        return Graph(
            features,
            groups,
            ~cues[is_first],
            cue_groups[is_first],
            chain_edges,
            _build_skip_edges(groups),
        )

    def _nearby(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens from each mention, or zero if outside its text."""
        neighbours = self.tokens + distance
        doc_offsets = self.words.first
        in_bounds = (neighbours >= doc_offsets[self.owners]) & (
            neighbours < doc_offsets[self.owners + 1]
        )
        return np.where(in_bounds, values.take(neighbours, mode="clip"), np.uint64(0))

    def _gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash the punctuation and whitespace immediately before and after each mention."""
        words = self.words
        left = np.maximum(
            np.append(0, words.ends)[self.tokens], words.text_starts[self.owners] - 1
        )
        right = np.append(words.starts, len(words.data))[self.tokens + 1]
        right = np.minimum(right, words.text_starts[self.owners + 1])
        return (
            words.hash_spans(np.maximum(left, self.starts - _MAX_GAP), self.starts),
            words.hash_spans(self.ends, np.minimum(right, self.ends + _MAX_GAP)),
        )

    def _also_in_lower_case(self) -> np.ndarray:
        """Flag mentions that also occur uncapitalised in their document; these are rarely names."""
        keys = self._hashes + self.words.owners.view(np.uint64)
        codes, unique_keys = pd.factorize(keys[self.tokens])
        seen = np.zeros(len(unique_keys) + 1, bool)
        space_delimited = self.words.original[self.words.starts - 1] == ord(" ")
        space_delimited &= self.words.original[self.words.ends] == ord(" ")
        seen[
            pd.Index(unique_keys).get_indexer(
                keys[space_delimited & (self._traits & _CAPITAL == 0)]
            )
        ] = True
        return seen[codes]

    def _stems(self, tokens: np.ndarray) -> np.ndarray:
        """Return per-document similarity keys for ``tokens``, ignoring case and a trailing "s"."""
        starts = self.words.starts[tokens]
        ends = self.words.ends[tokens]
        final_s = (self.words.original[ends - 1] == ord("s")) & (ends - starts > 4)
        return combine_hashes(
            self.words.hash_spans(starts, ends - final_s), self.words.owners[tokens]
        )


class Tagger:
    """PII tagger with a trained CRF, name cues and a confidence threshold for emitting spans."""

    def __init__(
        self, crf: SkipChainCRF, confidence: float, cues: Sequence[pd.Index] = ()
    ):
        self.crf = crf
        self.confidence = confidence
        self.cues = cues

    def spans(self, texts: list[bytes]) -> list[list[Span]]:
        """Return each text's pattern matches and CRF entities, sorted by start and kind.

        Entities that overlap a pattern match are dropped.
        """
        results = []
        for text, entities in zip(texts, self.entities(texts)):
            spans = pattern_spans(text.decode(errors="replace"))
            if spans and entities:
                covered = np.zeros(len(text), bool)
                for _, start, end in spans:
                    covered[start:end] = True
                entities = [
                    span
                    for span in entities
                    if not covered[span.start : span.end].any()
                ]
            results.append(
                sorted(spans + entities, key=lambda s: (s.start, KINDS.index(s.kind)))
            )
        return results

    def entities(self, texts: list[bytes]) -> list[list[Span]]:
        mentions = Mentions(texts, self.cues)
        results = [[] for _ in texts]
        if not len(mentions.tokens):
            return results
        probs = self.crf.marginals(mentions.graph())
        if mentions.add_similar(mentions.tokens[probs.argmax(axis=0) > 0]):
            probs = self.crf.marginals(mentions.graph())
        labels = np.where(probs.max(axis=0) >= self.confidence, probs.argmax(axis=0), 0)
        is_start = ~mentions.continues() | (labels != np.roll(labels, 1))
        first_indices, last_indices = (
            np.flatnonzero(mask & (labels > 0))
            for mask in (is_start, np.roll(is_start, -1))
        )
        doc_indices = mentions.owners[first_indices]
        starts = mentions.words.code_points(
            doc_indices, mentions.starts[first_indices]
        ).tolist()
        ends = mentions.words.code_points(
            doc_indices, mentions.ends[last_indices]
        ).tolist()
        for doc_index, label, start, end in zip(
            doc_indices, labels[first_indices], starts, ends
        ):
            results[doc_index].append(Span(LABELS[label], start, end))
        return results


def train_tagger(examples: Sequence[Example], confidence: float = 0.7) -> Tagger:
    """Fit the CRF on example texts annotated with ``name`` and ``secret`` spans."""
    texts = [text.encode() for text, _ in examples]
    base_mentions = Mentions(texts)
    doc_indices = base_mentions.words.owners
    starts = base_mentions.words.code_points(doc_indices, base_mentions.words.starts)
    label_ids = (
        next(
            (
                LABELS.index(s.kind)
                for s in examples[doc_index][1]
                if s.start <= start < s.end
            ),
            0,
        )
        for doc_index, start in zip(doc_indices.tolist(), starts.tolist())
    )
    labels = np.fromiter(label_ids, np.int64)
    cues = [
        _select_name_cues(keys, doc_indices, labels == LABELS.index("name"))
        for keys in base_mentions.cue_keys()
    ]
    mentions = Mentions(texts, cues)
    crf = SkipChainCRF(len(LABELS))
    mentions.add_similar(np.flatnonzero(labels))
    if len(mentions.tokens):
        crf.fit(mentions.graph(), labels[mentions.tokens])
    return Tagger(crf, confidence, cues)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: the ``kind`` and ``start``/``end`` character offsets of all detected PII.

    Matches of different patterns may overlap. Null and empty texts have no spans. Each row is
    processed independently and in full, without a shuffle. An existing ``spans`` column is
    replaced.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return annotate(
        docs, schema, lambda texts: [broadcast_tagger.value.spans(texts)], "text"
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlaps.

    Rows without spans, including those with null text, are unchanged. In redacted rows,
    ``n_chars`` is updated if the column exists.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(texts: list[bytes]) -> list[list[str | None]]:
        tagged = zip(texts, broadcast_tagger.value.spans(texts))
        return [
            [
                masked(text.decode(errors="replace"), spans) if spans else None
                for text, spans in tagged
            ]
        ]

    masked_df = annotate(pack_rows(docs), "masked string", mask_batch, "row.text")
    return unpack_rows(with_new_text(masked_df, F.col("masked")))


def masked(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(chain(parts, [text[offset:]]))


def _select_name_cues(
    keys: np.ndarray, doc_indices: np.ndarray, is_name: np.ndarray
) -> pd.Index:
    """Return keys that mark a name in enough texts, and in at least 25% of texts with that key."""
    stats = (
        pd.Series(is_name)
        .groupby([keys, doc_indices])
        .any()
        .groupby(level=0)
        .agg(["sum", "mean"])
    )
    return stats.index[(stats["sum"] >= _MIN_TEXTS_PER_CUE) & (stats["mean"] >= 0.25)]


def _traits(words: Words) -> np.ndarray:
    """Return a bitmask of the character classes in each token and the gap that follows it."""
    if not len(words):
        return np.zeros(0, np.uint8)
    data = words.original
    flags = np.frombuffer(
        bytearray(data).translate(_CHAR_FLAGS[:0x80].tobytes() + bytes(0x80)), np.uint8
    )
    two_byte_starts = np.flatnonzero(data >> 5 == 0b110)
    flags[two_byte_starts] = _CHAR_FLAGS[
        (data[two_byte_starts].astype(np.int16) & 0x1F) << 6
        | data[two_byte_starts + 1] & 0x3F
    ]
    return (
        np.bitwise_or.reduceat(flags, words.starts)
        | (flags[words.starts] & _UPPER) * _CAPITAL
    )


def _build_skip_edges(groups: np.ndarray) -> np.ndarray:
    """Connect each mention to the previous mention and the first mention in its group.

    This keeps the edge count linear in the number of mentions, with any two mentions in a group
    at most two hops apart.
    """
    order = np.argsort(groups, kind="stable")
    sorted_groups = groups[order]
    ranks = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    after_first = np.flatnonzero(ranks >= 1)
    after_second = np.flatnonzero(ranks >= 2)
    return order[
        np.stack(
            [
                np.append(after_first - 1, after_second - ranks[after_second]),
                np.append(after_first, after_second),
            ]
        )
    ]
