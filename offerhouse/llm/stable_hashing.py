"""Multi-probe LSH with p-stable projections for maximum inner product search.

Each hash is ``floor((a . x + b) / w)`` with Gaussian ``a`` (Datar et al., 2004). Vectors are scaled
into the unit ball and augmented with one dimension to lie on the unit sphere, where maximizing the
inner product minimizes distance (Neyshabur and Srebro, 2015). A query also probes the buckets
across its nearest boundaries, most likely first (Lv et al., "Multi-Probe LSH", 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

from offerhouse.llm.arrays import splitmix64

_MAX_HASHES = 32
_BUCKET_WIDTH_FACTOR = 2.5


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` tables with ``hashes`` hashes each, for norms up to ``radius``."""

    dimension: int
    radius: float
    width: float
    tables: int
    hashes: int
    probes: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        return splitmix64(
            self._keys(self._positions(_augment_vectors(vectors, self.radius)))
        ).view(np.int64)

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets each query probes in each table, starting with its own bucket."""
        positions = self._positions(_normalize_queries(queries))
        offsets, factors = positions % 1, self._factors()
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2
        )
        boundary_deltas = np.concatenate([-factors, factors], axis=1)[np.newaxis]
        boundary_deltas = np.take_along_axis(boundary_deltas, boundary_order, axis=2)
        key_deltas = boundary_deltas @ perturbations(self.hashes, self.probes).T
        return splitmix64(self._keys(positions)[..., np.newaxis] + key_deltas).view(
            np.int64
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        """Project points onto each table's random directions, in units of bucket width."""
        rng = np.random.RandomState(0)
        num_projections = self.tables * self.hashes
        projected = (
            points
            @ rng.standard_normal((self.dimension + 1, num_projections))
            / self.width
        )
        return (projected + rng.uniform(size=num_projections)).reshape(
            len(points), self.tables, self.hashes
        )

    def _factors(self) -> np.ndarray:
        seeds = np.arange(1, self.tables * self.hashes + 1, dtype=np.uint64)
        return splitmix64(seeds).reshape(self.tables, self.hashes)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Combine each table's hashes linearly into one key, so a perturbation is an addition."""
        cells = np.floor(positions).astype(np.int64).view(np.uint64)
        return (cells * self._factors()).sum(axis=2) + np.arange(
            self.tables, dtype=np.uint64
        )


def perturbations(num_hashes: int, max_probes: int) -> np.ndarray:
    """Return up to ``max_probes`` masks of the boundaries to cross, nearest boundary first.

    Probes are ordered by the expected squared distance to those boundaries, which ranks them by
    their estimated probability of containing a neighbour.
    """
    rank = np.arange(1, num_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = [*near_costs, *(1 - rank / (num_hashes + 1) + near_costs)[::-1]]
    probes = [()]
    heap = [(cost, (0,)) for cost in costs[:1]]
    while heap and len(probes) < max_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            probes.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in candidate), candidate)
                )
    masks = np.zeros((len(probes), len(costs)), np.uint64)
    for mask, boundaries in zip(masks, probes):
        mask[list(boundaries)] = 1
    return masks


def fit_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    radius: float,
    num_tables: int,
    max_probes: int,
    recall: float,
) -> tuple[HashFamily, float]:
    """Return the most selective family that meets the target ``recall``, and its measured recall.

    Row ``i`` of ``neighbours`` is a true neighbour of row ``i`` of ``queries``. If the target cannot
    be met, falls back to a family with no hashes and therefore a single bucket.
    """
    distances = np.linalg.norm(
        _normalize_queries(queries) - _augment_vectors(neighbours, radius), axis=1
    )
    width = max(_BUCKET_WIDTH_FACTOR * float(distances.mean()), 1e-3)
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    for num_hashes in range(_MAX_HASHES, 0, -1):
        family = HashFamily(
            queries.shape[1], radius, width, num_tables, num_hashes, max_probes
        )
        hits = (
            family.probe_sequences(unique_queries)[inverse]
            == family.buckets(neighbours)[..., None]
        )
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= recall:
            last_probe = int(np.argmax(cumulative_recall >= recall))
            return replace(family, probes=last_probe + 1), float(
                cumulative_recall[last_probe]
            )
    return (
        HashFamily(queries.shape[1], radius, width, tables=1, hashes=0, probes=1),
        1.0,
    )


def _augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.column_stack([unit_vectors, np.zeros(len(unit_vectors))])
