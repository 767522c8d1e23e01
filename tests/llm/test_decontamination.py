import re
from collections import defaultdict
from random import Random

import pyarrow as pa

from offerhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_df,
    generate_words,
    with_conflicting_columns,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return tuple(re.findall(rb"[^\0-/:-`{-\x7f]+", (text or "").encode().lower()))


def by_brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_words(text)) for item_id, text in items if split_words(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            ngram_index[words[start : start + 13]].add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), sorted(
            item_ids - {None}
        ), 20 * len(hit_positions) >= len(words) > 0


def test_find_contamination_matches_brute_force(spark):
    rng = Random(2)
    passages = [generate_words(rng, size) for size in (1, 2, 3, 4, 12, 13, 14, 40, 40)]
    passages += [rng.choices("ab", k=30), ["la"] * 20, passages[7][10:30]]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        items[5],
        (None, " ".join(passages[6])),
        (50, None),
        (51, "..."),
        (52, "École"),
    ]

    texts = []
    for _ in range(150):
        passage = rng.choice(passages)
        excerpt = passage[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 20, 99])]
        prefix, suffix = (
            generate_words(rng, rng.choice([0, 3, 200])) for _ in range(2)
        )
        texts.append(
            rng.choice([" ", ", ", "\n-"]).join(prefix + excerpt + suffix).title()
        )
    texts += [" ".join(rng.choices("ab", k=60_000)), "la " * 5000]
    texts += [" ".join(passages[5] + ["filler"] * padding) for padding in (247, 248)]
    docs = with_edge_case_rows(texts)

    result_df = find_contamination(
        with_conflicting_columns(make_documents_df(spark, docs), "item_id"),
        with_conflicting_columns(make_benchmark_df(spark, items)),
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), by_brute_force(docs, items))


def test_drops_only_contaminated_rows(spark):
    docs = [
        (1, "Two plus two?"),
        (1, "clean"),
        (None, "two PLUS two"),
        (None, None),
        (2, ""),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, docs))
    clean_df = drop_contaminated(
        input_df, make_benchmark_df(spark, [(1, "two plus two")])
    )
    assert clean_df.columns == input_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "clean"), (None, None), (2, "")]
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a b c")]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == [(1, 3, 0, [], False)]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
