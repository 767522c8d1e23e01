"""Tokenize batches of texts into flat arrays and compute word and n-gram hashes."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    splitmix64,
)

_SPACE = 0x20
_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Translation tables that normalize UTF-8 bytes. Bytes mapped to a space are word delimiters.
EXACT = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = EXACT.lower()
ALPHANUMERIC = bytes.maketrans(_NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)).lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48
# Odd multipliers, one for each of two independent rolling hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class WordBatch:
    """The flattened words of a text batch. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    Lowercasing applies only to A-Z, and all non-ASCII characters count as word characters.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        delimiter = bytes([translation_table.index(_SPACE)])
        raw, offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), delimiter)
        )
        self._data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = self._data != _SPACE
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the given words in the concatenated texts."""
        return self._starts[word_indices] - self.owners[word_indices] - 1

    def strings(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the normalized words at ``word_indices``, or all words by default."""
        word_indices = (
            np.arange(len(self.lengths)) if word_indices is None else word_indices
        )
        words_and_delimiters = to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_delimiters.take(2 * word_indices).view(pa.string())

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        first_chunks = (
            chunks[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = splitmix64(
            first_chunks + self.lengths.view(np.uint64) * np.uint64(_HASH_BASES[0])
        )
        pending_indices = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending_indices] - offset
            next_chunks = (
                chunks[self._starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = splitmix64(hashes[pending_indices] ^ next_chunks)
            pending_indices = pending_indices[remaining > 8]
        for index in pending_indices:
            start = self._starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + self.lengths[index]]
            )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def windows_or_whole(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram starts and sizes. A non-empty text under ``size`` words is one n-gram."""
        sizes = np.clip(self.counts, 1, size)
        window_counts = self.counts - sizes + 1
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            sizes, window_counts
        )

    def rolling(
        self, lane: int = 0
    ) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
        """Return a function that maps n-gram start indices and sizes to 64-bit rolling hashes.

        Each hash takes constant time for any n-gram size. Lanes 0 and 1 give independent hashes.
        """
        base = _HASH_BASES[lane]
        num_words = len(self.lengths)
        word_hashes = splitmix64(~self.hashes) if lane else self.hashes
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(num_words, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(num_words, pow(base, -1, 2**64), np.uint64))
        return lambda start, size: splitmix64(
            (prefix_sums[start + size] - prefix_sums[start]) * inverse_powers[start]
        )
