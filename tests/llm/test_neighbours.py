import math
from itertools import product

import numpy as np
import pyarrow as pa

from offerhouse.llm.neighbours import nearest_neighbours
from offerhouse.llm.queries import embedding_neighbours
from offerhouse.llm.stable_hashing import fit_hash_family, perturbations
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import make_df, read_sample_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def compute_recall(results, vector_rows, every, k):
    """Check the scores and ranking of each query's neighbours, then return mean recall@k."""
    ids = np.array([vec_id for vec_id, _ in vector_rows])
    matrix = np.array([vector for _, vector in vector_rows], np.float32).astype(float)
    results, recalls = sorted(collect_rows(results)), []
    for query_id, query in zip(ids[ids % every == 0], matrix[ids % every == 0]):
        scores = dict(
            zip(ids.tolist(), (matrix * query).cumsum(axis=1)[:, -1].tolist())
        )
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        neighbours = [row[1:] for row in results if row[0] == query_id]
        retrieved_ids = {vec_id for _, vec_id, _ in neighbours}
        expected_order = [vec_id for vec_id in ranked_ids if vec_id in retrieved_ids]
        assert len(neighbours) == k and neighbours == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(expected_order, 1)
        ]
        recalls.append(len(retrieved_ids & set(ranked_ids[:k])) / k)
    return np.mean(recalls)


def test_recall_on_sample_data(spark, sample_export):
    rows = read_sample_rows(sample_export, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(embedding_neighbours(spark, sample_export), rows, every=20, k=20)
        >= 0.9
    )


def test_recall_with_varying_norms_skew_and_unseen_queries(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 12)) * rng.lognormal(0, 0.5, size=(4000, 1))
    matrix[::3] = 2 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k=10,
        fitting_queries=150,
        numbers_per_task=16_000,
    )
    assert compute_recall(neighbours_df, rows, every=5, k=10) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    rows = [
        (0, [1, 2]),
        (1, [3]),
        *[(2, [1, 1])] * 2,
        (3, [-1, 0]),
        (3, [-5, 0]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "rank",
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_df
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(single_row_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, single_row_df).isEmpty()
    )


def test_probes_are_ordered_by_expected_distance():
    bucket_offsets = np.random.default_rng(0).uniform(size=(200_000, 3))
    costs = (np.sort(np.hstack([bucket_offsets, 1 - bucket_offsets])) ** 2).mean(axis=0)
    probes = perturbations(3, 100)
    valid_probes = {p for p in product((0, 1), repeat=6) if not np.dot(p, p[::-1])}
    assert len(probes) == 27 and set(map(tuple, probes.tolist())) == valid_probes
    assert (np.diff(probes @ costs) > -0.005).all()


def test_clustered_vectors_produce_small_candidate_sets():
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(200, 32)), 25, axis=0)
    matrix = centres + rng.normal(0, 0.2, centres.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    family, recall = fit_hash_family(
        matrix[::25], matrix[1::25], 1.0, 4, max_probes=128, recall=0.95
    )
    buckets = family.buckets(matrix)
    sequences = family.probe_sequences(matrix[::250])
    candidate_fractions = [
        np.isin(buckets, probes).any(axis=1).mean() for probes in sequences
    ]
    assert recall >= 0.95 and family.probes > 1 and np.mean(candidate_fractions) < 0.05
