"""Tokenize batches of texts and hash word n-grams without creating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from quadrille.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    expand_ranges,
    concat_utf8_bytes,
)
from quadrille.runtime import register_module_by_value

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps only the bytes in a regex class to zero."""
    return re.sub(separator_pattern, b"\0", bytes(range(256))).lower()


# Split on ASCII whitespace. NUL counts as a word character, so it is remapped to the unused space code.
WHITESPACE_TABLE = b" " + build_translation_table(rb"[\x20\x09-\x0D]")[1:]
# Words are sequences of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_TABLE = build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]")


class WordBatch:
    """The words in a batch of texts, stored as flat arrays. Null texts have no words.

    Per word: ``hashes`` (64-bit), ``rows`` (text index) and ``room`` (words remaining in the text, including
    this one). Per text: ``counts`` and ``bounds`` (offset of the first word, plus a final end offset).
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        data, self._text_starts = concat_utf8_bytes(texts, prefix=b" ")
        normalized = data.tobytes().translate(translation_table) + bytes(8)
        in_word = np.frombuffer(normalized, np.uint8) != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        self.hashes = _hash_bytes(normalized, self._starts, self._stops - self._starts)
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.rows = lengths_to_segment_ids(self.counts)
        self.room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        self._sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(HASH_BASE, len(self)), out=self._sums[1:])
        self._unshift = _powers(INVERSE_HASH_BASE, len(self))

    def __len__(self) -> int:
        return len(self.hashes)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the word spans with the given start positions and lengths."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Results are invalid where ``room < length``."""
        ngram_hashes = np.zeros(len(self), np.uint64)
        n_windows = max(0, len(self) - length + 1)
        ngram_hashes[:n_windows] = mix64(
            (self._sums[length:] - self._sums[:n_windows]) * self._unshift[:n_windows]
        )
        return ngram_hashes

    def locate(self, starts: np.ndarray, stops: np.ndarray) -> dict[str, np.ndarray]:
        """Return the half-open word and UTF-8 byte ranges of non-empty spans, relative to their texts."""
        row_indices = self.rows[starts]
        return {
            "start": starts - self.bounds[row_indices],
            "stop": stops - self.bounds[row_indices],
            "start_byte": self._starts[starts] - self._text_starts[row_indices] - 1,
            "stop_byte": self._stops[stops - 1] - self._text_starts[row_indices] - 1,
        }


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        offsets = 8 * expand_ranges(np.ones_like(long_indices), n_extra_chunks)
        chunks = (
            uint64_view[starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * HASH_BASE),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
    return hashes


register_module_by_value(__name__)
