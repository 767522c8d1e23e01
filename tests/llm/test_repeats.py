import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from offerhouse.llm import frames, repeats
from offerhouse.llm.repeats import remove_repeats
from tests.comparing import assert_rows_equal, sort_rows, collect_rows
from tests.llm.texts import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    with_edge_case_rows,
)


def split_words(text):
    return tuple(re.findall(r"[^ \t-\r]+", text or ""))


def by_brute_force(docs, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    ngram_counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = (
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[words[i : i + window]] > 1
        )
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(35, 2**20), (8, 0), (1, 2**20)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng, texts = Random(window), []
    # Cover passage lengths just below, at and above the window size, at every block offset.
    for size in (window - 1, window, window + 1, 3 * window):
        for offset in range(20):
            passage = generate_words(rng, size)
            texts += [
                generate_words(rng, n) + passage + generate_words(rng, n % 3)
                for n in (offset, 7)
            ]
    shared_suffix = generate_words(rng, 50)
    repeated_passage = generate_words(rng, 40)
    texts += [generate_words(rng, n % 9) + shared_suffix for n in range(200)]
    texts += [["ha"] * count for count in (window, 500)] + [
        ["ho"] * (window + 1),
        ["hu"] * window,
    ]
    texts += [
        repeated_passage + generate_words(rng, 70_000) + repeated_passage,
        rng.choices("abc", k=3000),
    ]
    docs = with_edge_case_rows(
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    )

    result_df = remove_repeats(make_documents_df(spark, docs), window=window)
    rows = collect_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], split_words(row[3])) for row in rows) == sort_rows(
        by_brute_force(docs, window)
    )


def test_duplicate_ids_and_rows_do_not_cause_bucket_skew(spark, monkeypatch):
    rng = Random(0)
    original_spans = repeats._EntryShuffle.spans
    max_bucket_shares = []

    def spy_on_spans(shuffle, matches_df, **kwargs):
        bucket_sizes = dict(
            matches_df.groupBy("bucket").agg(F.sum(length("position"))).collect()
        )
        max_bucket_shares.append(
            max(bucket_sizes.values()) / sum(bucket_sizes.values())
        )
        return original_spans(shuffle, matches_df, **kwargs)

    monkeypatch.setattr(repeats._EntryShuffle, "spans", spy_on_spans)
    shared_suffix = generate_words(rng, 60)
    docs = [(7, " ".join(generate_words(rng, 20) + shared_suffix)) for _ in range(400)]
    docs += [
        (None, " ".join(generate_words(rng, 60))),
        (8, "too short to repeat"),
    ] * 2000
    result_df = remove_repeats(
        make_documents_df(spark, docs), text_bytes_per_task=100_000
    )
    rows = collect_rows(result_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], split_words(row[3])) for row in rows) == sort_rows(
        by_brute_force(docs, 35)
    )
    assert len(max_bucket_shares) == 2 and max(max_bucket_shares) < 1 / 3


def test_preserves_remaining_whitespace_and_input_columns(spark):
    docs = [
        (1, " é\n\nx a b c\ty  z\n"),
        (2, "a b c first"),
        (3, "last\na b\nc "),
        (4, "a b c"),
        (5, " A b c "),
        (6, None),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, docs))
    result_df = remove_repeats(input_df, window=3)
    assert result_df.columns == [*input_df.columns, "n_removed"]
    assert_rows_equal(
        result_df.select("text", "n_words", "starts"),
        [
            (text, n_words, "extra")
            for text, n_words in zip(
                [" é\n\nx y  z\n", "first", "last", "", " A b c ", None],
                [7, 4, 4, 3, 3, 0],
            )
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
