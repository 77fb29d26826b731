"""Vectorized word tokenization of text batches into NumPy arrays of byte offsets and hashes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPACE = 0x20
_SYMBOL_LEAD_BYTES = ((0xC2, 2), (0xE2, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_PACKED_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second, np.uint64))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Words:
    """Words (maximal runs of word bytes) in a batch of UTF-8 texts, indexed across the batch.

    ``pattern`` is a repeated character class that treats all non-ASCII characters alike. With
    ``split_symbols``, the punctuation and symbols in U+0080 to U+00BF and U+2000 to U+2FFF also
    act as delimiters. ``lower`` lowercases A-Z only. The words of text ``i`` have indices from
    ``first[i]`` up to, but not including, ``first[i + 1]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        pattern: str = SPACED_WORD,
        lower: bool = False,
        split_symbols: bool = False,
    ):
        # Pad the buffer so that any word can be read eight bytes at a time.
        data = b"\n".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.original = np.frombuffer(data, np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        lookup_table = bytes(byte in word_bytes for byte in range(256))
        self._inside = np.frombuffer(bytearray(data).translate(lookup_table), bool)
        for lead, length in _SYMBOL_LEAD_BYTES if split_symbols else ():
            self._inside[
                np.flatnonzero(self.original == lead)[:, None] + np.arange(length)
            ] = False
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.first[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash of each byte span in ``data``."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - starts
        prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(lengths.view(np.uint64), prefixes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_PACKED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        mask = self._inside.copy()
        buffer = np.frombuffer(bytearray(self.data), np.uint8)
        mask[self.ends], buffer[self.ends] = True, _SPACE
        return buffer[mask].tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        if not len(offsets):
            return offsets
        starts = self.text_starts[text_indices]
        count_before = self._continuation_bytes.searchsorted
        return offsets - starts - (count_before(offsets) - count_before(starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.original & 0xC0 == 0x80)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
