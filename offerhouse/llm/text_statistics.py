"""Document-level statistics that distinguish prose from menus, all caps, symbols and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from offerhouse.llm.arrays import flatten_bytes, splitmix64
from offerhouse.llm.frames import sanitize_text
from offerhouse.llm.words import LOWER_CASE, WordBatch

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "words_per_line",
    "upper_share",
    "digit_share",
    "stop_share",
    "comma_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_line_share",
)

# ASCII character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            n
            for n, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
# Byte translation table that makes WordBatch treat each line as a single word.
_LINE_TRANSLATION = bytes.maketrans(b" \n", b"\t ")


def text_statistics(text: Column | str) -> Column:
    """Return the ``STATISTICS`` as a struct of doubles. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return arrow_udf(_compute_statistics, schema)(sanitize_text(text))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    words = WordBatch(texts, LOWER_CASE)
    lines = WordBatch(texts, _LINE_TRANSLATION)
    num_rows = len(texts)

    def ratio(rows: np.ndarray, totals: np.ndarray, weights: np.ndarray | None = None):
        return np.bincount(rows, weights, num_rows) / np.maximum(totals, 1)

    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    positions = np.flatnonzero(classes != 0)
    byte_rows, classes = (
        np.searchsorted(offsets, positions, "right") - 1,
        classes[positions],
    )
    stats = {
        name: ratio(byte_rows[classes == class_id], np.diff(offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }

    term_rows, term_counts = _count_distinct_hashes(words.owners, words.hashes)
    max_term_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    bigram_starts = words.window_starts(2)
    bigram_hashes = (
        splitmix64(words.hashes[bigram_starts]) ^ words.hashes[bigram_starts + 1]
    )
    stats |= {
        "n_words": words.counts.astype(float),
        "mean_word_bytes": ratio(words.owners, words.counts, words.lengths),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "short_word_share": ratio(words.owners[words.lengths <= 3], words.counts),
        "long_word_share": ratio(words.owners[words.lengths >= 20], words.counts),
        "distinct_word_share": ratio(term_rows, words.counts),
        "top_word_share": max_term_counts / np.maximum(words.counts, 1),
        "distinct_pair_share": ratio(
            _count_distinct_hashes(words.owners[bigram_starts], bigram_hashes)[0],
            words.counts - 1,
        ),
        "distinct_line_share": ratio(
            _count_distinct_hashes(lines.owners, lines.hashes)[0], lines.counts
        ),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _count_distinct_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and count of each distinct hash per row, comparing the top 40 bits."""
    keys = rows << 40 | (hashes >> np.uint64(24)).view(np.int64)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    return distinct_keys >> 40, counts
