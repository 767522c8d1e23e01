"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

The buckets of all hash tables are partitioned into shards. Each query is routed to the shards that
hold its probed buckets, each shard ranks the rows in those buckets by exact inner product, and the
per-shard top-k results are merged. Skewed shards, with a huge bucket or very many queries, are
split into tiles of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    hypot,
    isnull,
    lit,
    pmod,
    row_number,
    size,
)

from offerhouse.llm.arrays import to_list_array, concat_ranges, rank_in_run, run_offsets
from offerhouse.llm.frames import (
    TILE_KEY,
    limit_arrow_batch_size,
    deterministic_sample,
    stored,
    tiles,
)
from offerhouse.llm.stable_hashing import HashFamily, fit_hash_family

log = logging.getLogger(__name__)

_QUERIES_PER_BATCH = 256
_SCORE_BATCH_SIZE = 250_000
_RESCORE_BATCH_SIZE = 4096


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    recall: float = 0.96,
    tables: int = 4,
    max_probes: int = 256,
    fitting_queries: int = 200,
    numbers_per_task: int = 4_000_000,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, id and ``score``.

    The score is the exact inner product in double precision, with ties broken by the smaller id.
    A candidate with the query's own id is excluded. Every candidate is indexed. The hash tables are
    tuned to reach ``recall`` on a sample of at most ``fitting_queries`` queries, whose ground truth
    is computed by brute force. A query whose probes return fewer than ``k`` rows falls back to
    brute force, so it has fewer than ``k`` neighbours only if there are too few candidates.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or have a null
    or non-finite element. Shorter vectors are zero-padded. Rows that share an id, including
    duplicate rows, count once with their best score. Other columns are ignored, and the result is
    empty if either input is. ``numbers_per_task`` limits memory use without affecting the result.
    """
    limit_arrow_batch_size(queries.sparkSession)
    queries = stored(_filter_valid_vectors(queries, id_col, vector_col))
    candidates = stored(_filter_valid_vectors(candidates, id_col, vector_col))
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    max_size = F.max(size("vector"))
    num_candidates, max_norm, dimension = candidates.agg(
        count("*"), F.max(norm), max_size
    ).first()
    dimension = max(dimension or 1, queries.agg(max_size).first()[0] or 1)
    search = _BucketSearch(k, dimension, numbers_per_task)

    sample = stored(deterministic_sample(queries, fitting_queries, "id"))
    neighbours = stored(search.by_brute_force(sample, candidates))
    if not neighbours.isEmpty():
        pairs = _collect_vector_pairs(neighbours, sample, candidates, dimension)
        family, sample_recall = fit_hash_family(
            *pairs, max_norm, tables, max_probes, recall
        )
        log.info(
            "%s finds %.3f of the fitting queries' neighbours", family, sample_recall
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            parallelism,
            math.ceil(
                2 * num_candidates * family.tables * dimension / numbers_per_task
            ),
        )
        probes = _build_probes(queries, family, num_shards)
        entries = _build_index(candidates, family, num_shards)
        neighbours = stored(search.in_buckets(probes, entries))

    complete_ids = neighbours.filter(col("rank") == k).select("query_id")
    incomplete_queries = stored(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if not incomplete_queries.isEmpty():
        complete_results = neighbours.join(complete_ids, "query_id", "left_semi")
        neighbours = complete_results.unionByName(
            search.by_brute_force(incomplete_queries, candidates)
        )
    return neighbours.select("query_id", "rank", col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    # Spark sorts NaN above infinity, so checking the min and max detects any non-finite value.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("vector", isnull)
    )
    return df.filter(
        col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _collect_vector_pairs(
    neighbours: DataFrame, sample: DataFrame, candidates: DataFrame, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the vectors of the sampled queries and their neighbours as row-aligned matrices."""
    with_query = neighbours.join(
        broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = candidates.join(broadcast(with_query), "id").groupBy("query_id", "id")
    pairs = pairs.agg(
        F.min("query").alias("query"), F.min("vector").alias("vector")
    ).toArrow()
    pairs = pairs.sort_by([("query_id", "ascending"), ("id", "ascending")])
    return _to_matrix(pairs["query"], dimension), _to_matrix(pairs["vector"], dimension)


def _build_index(
    candidates: DataFrame, family: HashFamily, num_shards: int
) -> DataFrame:
    """Build the LSH index: one row per candidate and hash table, with its bucket and ``shard``."""

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        keys = family.buckets(_to_matrix(vectors, family.dimension))
        return to_list_array(keys.ravel(), family.tables * np.arange(len(vectors) + 1))

    hashed = stored(candidates.withColumn("buckets", compute_buckets("vector")))
    entries = hashed.select("id", "vector", explode("buckets").alias("bucket"))
    shard = pmod("bucket", lit(num_shards)).alias("shard")
    return entries.select("id", "vector", shard, array("bucket").alias("buckets"))


def _build_probes(queries: DataFrame, family: HashFamily, num_shards: int) -> DataFrame:
    """Return one row per query and probed ``shard``, with the ``buckets`` to probe there."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                keys = family.probe_sequences(
                    _to_matrix(chunk["vector"], family.dimension)
                )
                row_idx = np.repeat(np.arange(len(chunk)), keys[0].size)
                keys = keys.ravel()
                keys = keys[np.lexsort((keys % num_shards, row_idx))]
                offsets = run_offsets(row_idx, keys % num_shards)
                probes = chunk.take(row_idx[offsets[:-1]])
                probes = probes.append_column(
                    "shard", pa.array(keys[offsets[:-1]] % num_shards)
                )
                yield probes.append_column("buckets", to_list_array(keys, offsets))

    schema = f"id long, vector {queries.dtypes[1][1]}, shard long, buckets array<long>"
    return stored(queries.mapInArrow(route_to_shards, schema))


class _BucketSearch:
    """Exact top-k search over the rows in the given buckets."""

    def __init__(self, k: int, dimension: int, capacity: int):
        self._k = k
        self._dimension = dimension
        self._capacity = capacity

    def by_brute_force(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score every block of queries against every block of candidates."""
        # With a literal join key, Spark would join the block counts using a nested loop join.
        zero = pmod("id", lit(1))
        single_bucket = {"shard": zero, "buckets": array(zero)}
        return self.in_buckets(
            queries.withColumns(single_bucket), candidates.withColumns(single_bucket)
        )

    def in_buckets(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        k, dimension = self._k, self._dimension
        weight = size("buckets") + dimension
        sides = tiles(probes, entries, "shard", "id", weight, self._capacity)
        probes, entries = (side.groupBy("shard", *TILE_KEY) for side in sides)
        tile_top_k = probes.cogroup(entries).applyInArrow(
            lambda tile_probes, tile_entries: _top_k_in_tile(
                tile_probes, tile_entries, k, dimension
            ),
            "query_id long, id long, score double",
        )
        merged = tile_top_k.repartition("query_id").groupBy("query_id", "id")
        merged = merged.agg(F.max("score").alias("score"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return merged.withColumn("rank", rank).filter(col("rank") <= k)


def _top_k_in_tile(
    probes: pa.Table, entries: pa.Table, k: int, dimension: int
) -> pa.Table:
    buckets = entries["buckets"].combine_chunks().flatten().to_numpy()
    order = np.lexsort((entries["id"].to_numpy(), buckets))
    buckets, top_k = buckets[order], _TopKAccumulator(
        probes, entries.take(order), k, dimension
    )

    probe_lists = probes["buckets"].combine_chunks()
    probe_keys = probe_lists.flatten().to_numpy()
    query_idx = probe_lists.value_parent_indices().to_numpy()
    order = np.argsort(probe_keys)
    starts, stops = (
        np.searchsorted(buckets, probe_keys[order], side) for side in ("left", "right")
    )
    is_nonempty = starts < stops
    query_idx = query_idx[order][is_nonempty]
    starts = starts[is_nonempty]
    stops = stops[is_nonempty]
    for run_start, run_end in pairwise(run_offsets(starts).tolist()):
        top_k.offer(
            query_idx[run_start:run_end], np.arange(starts[run_start], stops[run_start])
        )
    return top_k.table()


class _TopKAccumulator:
    """Tracks the running top ``k`` rows for each query in a tile.

    Rounding in a matrix product depends on its shape, so those scores only prefilter the pairs.
    Potential top-k pairs are rescored with a left-to-right sum so that equal vectors tie exactly.
    """

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int, dimension: int):
        self._k = k
        self._query_ids = queries["id"].to_numpy()
        self._ids = candidates["id"].to_numpy()
        self._queries, self._rows = (
            _to_matrix(side["vector"], dimension) for side in (queries, candidates)
        )
        max_abs = max(self._rows.max(initial=0), -self._rows.min(initial=0))
        self._rounding = (
            4 * dimension * np.finfo(float).eps * max_abs * abs(self._queries).sum(1)
        )
        self._floors = np.full(len(queries), -np.inf)
        self._held = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        self._unranked = 0

    def offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score the given rows against each given query. The rows must be sorted by id."""
        if len(query_idx) * len(row_idx) > _SCORE_BATCH_SIZE:
            row_idx = self._without_surplus_copies(row_idx)
        vectors = self._rows[row_idx].T
        batch_size = _SCORE_BATCH_SIZE // len(row_idx) + 1
        first_per_id = run_offsets(self._ids[row_idx])[:-1]
        for start in range(0, len(query_idx), batch_size):
            batch = query_idx[start : start + batch_size]
            scores = self._queries[batch] @ vectors
            # Use the top k + 1 ids for the cutoff, since one of them may be the query's own.
            if (kth := len(first_per_id) - self._k - 1) >= 0:
                self._raise_floors(
                    batch, np.partition(scores[:, first_per_id], kth)[:, kth]
                )
            selected = np.nonzero(scores >= self._floors[batch, np.newaxis])
            self._held.append(
                (batch[selected[0]], row_idx[selected[1]], scores[selected])
            )
            self._unranked += len(selected[0])
            if self._unranked > max(_SCORE_BATCH_SIZE, self._k * len(self._queries)):
                self._rank()

    def table(self) -> pa.Table:
        self._rank()
        query_idx, row_idx, scores = self._held[0]
        columns = [self._query_ids[query_idx], self._ids[row_idx], scores]
        return pa.table(columns, ["query_id", "id", "score"])

    def _without_surplus_copies(self, row_idx: np.ndarray) -> np.ndarray:
        """Keep the smallest k + 1 ids per distinct vector: k results plus a possible self-match."""
        vectors = self._rows[row_idx]
        group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        order = np.argsort(group_ids, kind="stable")
        order = order[run_offsets(group_ids[order], self._ids[row_idx[order]])[:-1]]
        return np.sort(row_idx[order[rank_in_run(group_ids[order]) <= self._k]])

    def _raise_floors(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Raise each query's score cutoff, given that ``k`` rows score at least this high."""
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], scores - self._rounding[query_idx]
        )

    def _rank(self) -> None:
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._held))
        top = self._top(query_idx, row_idx, scores)
        kth_best = top[rank_in_run(query_idx[top]) == self._k - 1]
        self._raise_floors(query_idx[kth_best], scores[kth_best])
        shortlist = np.flatnonzero(scores >= self._floors[query_idx])
        query_idx = query_idx[shortlist]
        row_idx = row_idx[shortlist]
        scores = scores[shortlist]
        for start in range(0, len(shortlist), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores[batch] = (
                self._queries[query_idx[batch]] * self._rows[row_idx[batch]]
            ).cumsum(1)[:, -1]
        top = self._top(query_idx, row_idx, scores)
        self._held, self._unranked = [(query_idx[top], row_idx[top], scores[top])], 0

    def _top(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return ranked indices of each query's top ``k``, without duplicate ids or self-matches."""
        ids = self._ids[row_idx]
        order = np.lexsort((ids, -scores, query_idx))
        pair_keys = (
            query_idx[order] * len(self._ids)
            + np.unique(ids, return_inverse=True)[1][order]
        )
        order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
        order = order[ids[order] != self._query_ids[query_idx[order]]]
        return order[rank_in_run(query_idx[order]) < self._k]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert the vectors to a float64 matrix with one zero-padded row per vector."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    matrix = np.zeros(len(vectors) * dimension)
    flat_idx = concat_ranges(
        np.arange(len(vectors)) * dimension, vectors.value_lengths().to_numpy()
    )
    matrix[flat_idx] = vectors.flatten().to_numpy()
    return matrix.reshape(-1, dimension)
