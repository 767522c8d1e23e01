import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerhouse.llm.words import ALPHANUMERIC, EXACT, WordBatch

TEXTS = st.lists(
    st.text("abAB0é日-\0 \t\n", max_size=70) | st.text(max_size=20), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_regex(texts):
    lowercased = [text.encode().lower().decode() for text in texts]
    cases = [
        (EXACT, r"[^ \t-\r]+", texts),
        (ALPHANUMERIC, r"[^\0-/:-`{-\x7f]+", lowercased),
    ]
    for normalization, pattern, normalized_texts in cases:
        batch = WordBatch(
            pa.array(["not in the slice", *texts], pa.string())[1:], normalization
        )
        expected = [re.findall(pattern, text) for text in normalized_texts]
        assert batch.counts.tolist() == list(map(len, expected))
        assert batch.strings().to_pylist() == sum(expected, [])


@given(TEXTS, st.integers(1, 3), st.integers(0, 1))
@settings(deadline=None)
def test_rolling_hashes_match_iff_ngrams_match(texts, window_size, lane):
    batch = WordBatch(pa.array(texts * 2, pa.string()), EXACT)
    words, (starts, sizes) = batch.strings().to_pylist(), batch.windows_or_whole(
        window_size
    )
    ngrams = [tuple(words[start : start + size]) for start, size in zip(starts, sizes)]
    hashes = batch.rolling(lane)(starts, sizes).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_long_word_hash_depends_on_every_byte():
    texts = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in (0, 1, 9, 60)
    ]
    assert len(np.unique(WordBatch(pa.array(texts), EXACT).hashes)) == len(texts)
