from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from offerhouse.llm import frames, near_duplicates
from offerhouse.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    band_keys,
    choose_lsh_bands,
    estimate_jaccard,
)
from offerhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from offerhouse.llm.queries import near_duplicate_components
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    make_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def by_brute_force(docs, threshold_pct):
    def extract_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {
            words[start : start + 5]
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    adjacency = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 2 * min(len(left), len(right)) > max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                adjacency[left_id].add(right_id), adjacency[right_id].add(left_id)
    for doc_id, shingles in shingle_sets:
        component = {doc_id}
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        yield doc_id, len(shingles), min(component), doc_id == min(component)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_words(rng, 1)[0]
    return words


def test_sample_components_match_brute_force(spark, sample_export):
    docs = read_sample_rows(sample_export, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_components(spark, sample_export), by_brute_force(docs, 85)
    )


@pytest.mark.parametrize("is_cramped", [False, True])
def test_handles_borderline_pairs_transitive_matches_and_edge_cases(
    spark, monkeypatch, is_cramped
):
    rng = Random(7)
    base = generate_words(rng, 150)
    short = generate_words(rng, 24)
    long = generate_words(rng, 40_000)
    texts = [
        base,
        short,
        short[:21],
        short[:20],
        long,
        apply_random_edits(rng, long, 300),
    ]
    # Most pairs of these variants fall just below the threshold, and the first variant matches none.
    template = generate_words(rng, 150)
    texts += [
        apply_random_edits(rng, template, n)
        for n in [4, *rng.choices([1, 2, 2, 3, 3], k=120)]
    ]
    for _ in range(25):
        texts.append(base := apply_random_edits(rng, base, 2))
    for boundary_words in (generate_words(rng, 24) for _ in range(30)):
        texts += [boundary_words, boundary_words[:21], boundary_words[4:]]
    texts += [["Same", "few", "words"], ["same", "FEW", "words"]] * 40
    docs = with_edge_case_rows(map(" ".join, texts))

    limits = {}
    if is_cramped:
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 100)
        limits = {"shingles_per_task": 6000}
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, docs)),
        threshold=0.85,
        **limits,
    )
    assert_rows_equal(groups_df.drop(*frames.ROW_KEY), by_brute_force(docs, 85))


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    rng, compared_ids = Random(8), set()
    passage = generate_words(rng, 80)
    texts = [passage + generate_words(rng, 20) for _ in range(300)]
    docs = list(
        enumerate(map(" ".join, [*texts, texts[250][:-1], passage, passage + ["end"]]))
    )

    def spy_on_tiles(unmatched_df, candidates_df, *args):
        compared_ids.update(row.id for row in candidates_df.collect())
        return frames.tiles(unmatched_df, candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "tiles", spy_on_tiles)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, docs), threshold=0.85, shingles_per_task=4000
    )
    assert_rows_equal(groups_df.drop(*frames.ROW_KEY), by_brute_force(docs, 85))
    assert {301, 302} <= compared_ids <= {250, 300, 301, 302}


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = [(2, "a b"), (1, "A  b"), (None, "a b"), (3, ""), (4, "")]
    input_df = with_conflicting_columns(make_documents_df(spark, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (None,), (3,), (4,)])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def make_overlapping_sets(size, overlap, pairs):
    offsets = [(pair, start) for pair in range(pairs) for start in (0, size - overlap)]
    texts = (
        " ".join(f"{pair}.{n}" for n in range(start, start + size))
        for pair, start in offsets
    )
    return ShingleSets(pa.array(texts), 1)


@pytest.mark.parametrize(
    ("size", "common"), [(9, 8), (90, 80), (1500, 1000), (1500, 0)]
)
def test_jaccard_estimates_and_band_collision_rates_are_unbiased(size, common):
    shingle_sets = make_overlapping_sets(size, common, pairs=200)
    jaccard = common / (2 * size - common)
    registers = shingle_sets.registers()
    estimates = [
        estimate_jaccard(
            registers[n], size, registers[[n + 1]], shingle_sets.sizes[:1]
        )[0]
        for n in range(0, len(registers), 2)
    ]
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01 if common else 0.0002)
    keys = band_keys(registers, 64, 4)
    assert (keys[::2] == keys[1::2]).mean() == pytest.approx(jaccard**4, abs=0.02)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.85, 0.99, 1.0])
def test_lsh_bands_fit_sketch_and_meet_false_negative_target(threshold):
    num_bands, band_size = choose_lsh_bands(threshold, 1e-6)
    assert (
        0 < num_bands * band_size <= BUCKETS
        and (1 - threshold**band_size) ** num_bands <= 1e-6
    )
