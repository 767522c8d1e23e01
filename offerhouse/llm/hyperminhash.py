"""HyperMinHash sketches of shingle sets.

Based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020). The high bits of a shingle's
hash select a bucket. The bucket's register stores the minimum hash suffix as a 16-bit float: its
leading-zero count followed by the mantissa bits. A register of 0 marks an empty bucket.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from offerhouse.llm.arrays import run_offsets, splitmix64
from offerhouse.llm.words import LOWER_CASE, WordBatch

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 2**BUCKET_BITS

_TOLERANCE_STD_ERRORS = 6


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit ``hashes``.

    ``owners`` holds the text index of each hash. A text shorter than ``shingle_words`` produces a
    single shingle containing all of its words.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = WordBatch(texts, LOWER_CASE)
        starts, lengths = words.windows_or_whole(shingle_words)
        hashes = words.rolling()(starts, lengths)
        text_indices = words.owners[starts]
        for start, stop in pairwise(run_offsets(text_indices).tolist()):
            hashes[start:stop].sort()
        unique_indices = run_offsets(text_indices, hashes)[:-1]
        self.hashes = hashes[unique_indices]
        self.owners = text_indices[unique_indices]
        self.sizes = np.bincount(self.owners, minlength=len(texts))

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to identify equal sets."""
        sums = np.zeros((2, len(self.sizes)), np.uint64)
        np.add.at(sums[0], self.owners, self.hashes)
        np.add.at(sums[1], self.owners, splitmix64(self.hashes))
        return sums.T

    def registers(self) -> np.ndarray:
        """Compute the HyperMinHash sketch of each set."""
        buckets = self.hashes >> np.uint64(64 - BUCKET_BITS)
        min_indices = run_offsets(self.owners, buckets)[:-1]
        suffixes = (
            self.hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(64 - 53)
        )
        fraction, exponent = np.frexp(np.maximum(suffixes, 1).astype(np.float64))
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers = np.zeros((len(self.sizes), BUCKETS), np.uint16)
        leading_zeros = 53 - exponent
        register_indices = self.owners[min_indices], buckets[min_indices]
        registers[register_indices] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
        return registers

    def shared_bits(self) -> np.ndarray:
        """Return a bitset per set, with one bit for each shingle that occurs in multiple sets."""
        _, codes, set_counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = set_counts > 1
        shared_mask = is_shared[codes]
        positions = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        width = is_shared.sum() // 64 + 1
        bits = np.zeros(len(self.sizes) * width, np.int64)
        np.add.at(
            bits,
            self.owners[shared_mask] * width + (positions >> 6),
            1 << (positions & 63),
        )
        return bits.view(np.uint64).reshape(-1, width)


def choose_lsh_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the LSH band count and band size, preferring the largest band size.

    The false negative rate for a pair at the similarity threshold is at most ``miss_rate``.
    """
    for band_size in range(BUCKETS, 0, -1):
        for n_bands in range(1, BUCKETS // band_size + 1):
            if (1 - threshold**band_size) ** n_bands <= miss_rate:
                return n_bands, band_size
    raise ValueError(f"{BUCKETS} registers cannot find pairs as unlike as {threshold}")


def band_keys(registers: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of each sketch."""
    bands = _densify(registers)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    factors = splitmix64(
        np.arange(1, n_bands * band_size + 1, dtype=np.uint64)
    ).reshape(n_bands, band_size)
    return splitmix64((bands * (factors | np.uint64(1))).sum(axis=2)).view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own pseudorandom probe order.

    Bands of short texts then collide as often as those of long texts (Shrivastava, 2017).
    """
    sort_keys = splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in sort_keys.argsort(axis=1).T:
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other set and the number of buckets used.

    Short registers can also match by chance, so the expected number of collisions between disjoint
    sets of these sizes is subtracted.
    """
    n_used = np.count_nonzero(other_sketches | sketch, axis=1)
    n_matches = np.count_nonzero(other_sketches == sketch, axis=1) - (BUCKETS - n_used)
    unique_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    return (
        n_matches - _expected_collisions(size, unique_sizes)[inverse]
    ) / n_used, n_used


def _expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of register collisions between disjoint sets of the given sizes.

    Each bucket's minimum is approximately exponentially distributed. The collision probability is
    summed over leading-zero counts.
    """
    lower_bounds = 0.5 ** np.arange(1, 40)
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    tail_probs = np.exp(-np.outer(rate + other_rates, lower_bounds))
    mean_bin_width = (tail_probs - tail_probs**2) @ lower_bounds / 2**MANTISSA_BITS
    return BUCKETS * rate * other_rates / (rate + other_rates) * mean_bin_width


def may_reach_threshold(
    threshold: float,
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Check whether each estimate is above the threshold or within six standard errors of it."""
    estimates, n_used = estimate_jaccard(sketch, size, other_sketches, other_sizes)
    tolerance = (
        _TOLERANCE_STD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_used)
        + 1 / n_used
    )
    return estimates + tolerance >= threshold
