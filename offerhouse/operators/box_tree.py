"""In-memory k-d tree search that each ``proximity`` task runs on its partition.

Candidates are recursively split into bounding boxes. A box entirely within a probe's radius is
counted in bulk and a box entirely outside is pruned, avoiding pairwise comparisons in dense areas.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PROBE_BATCH_SIZE = 4096


class Points(NamedTuple):
    """Points as parallel arrays, compared only within a ``tile``. Equal ``ids`` mean one point."""

    ids: np.ndarray
    tile: np.ndarray
    xyz: np.ndarray
    time: np.ndarray

    def take(self, index: np.ndarray) -> Points:
        return Points(*(values[index] for values in self))


class _TreeLevel(NamedTuple):
    """Bounding boxes at one depth. ``entries`` holds ``box * len(candidates) + candidate``, sorted."""

    entries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray


def search_neighbours(
    probes: Points, candidates: Points, radius: float, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's count of candidates within ``radius`` and the lookback ``window``, and
    the distance to the nearest one other than itself (infinity if there is none)."""
    counts = np.zeros(len(probes.ids), np.int64)
    nearest = np.full(len(probes.ids), np.inf)
    candidates = candidates.take(np.argsort(candidates.time))
    tiles, roots = np.unique(candidates.tile, return_inverse=True)
    levels = list(_build_levels(roots, candidates.xyz))
    # Sort probes by tile and time for cache locality.
    sort_order = np.lexsort((probes.time, probes.tile))
    probe_indices = sort_order[np.isin(probes.tile[sort_order], tiles)]
    for start in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
        index = probe_indices[start : start + _PROBE_BATCH_SIZE]
        batch = probes.take(index)
        batch = batch._replace(tile=np.searchsorted(tiles, batch.tile))
        counts[index], nearest[index] = _traverse_tree(
            batch, candidates, levels, radius, window
        )
    return counts, nearest


def _build_levels(box: np.ndarray, xyz: np.ndarray) -> Iterator[_TreeLevel]:
    """Bisect each box along its longest axis until it holds one location or at most two points."""
    point_idx = np.arange(len(xyz))
    while len(point_idx):
        entries = np.sort(box * len(xyz) + point_idx)
        box, point_idx = np.divmod(entries, len(xyz))
        box_offsets = np.flatnonzero(np.diff(box, prepend=-1))
        low = np.minimum.reduceat(xyz[point_idx], box_offsets)
        high = np.maximum.reduceat(xyz[point_idx], box_offsets)
        should_split = (high > low).any(axis=1) & (np.bincount(box) > 2)
        first_child = np.where(should_split, 2 * np.cumsum(should_split) - 2, -1)
        yield _TreeLevel(entries, low, high, first_child)

        box, point_idx = box[should_split[box]], point_idx[should_split[box]]
        axis = (high - low).argmax(axis=1)[box]
        coord = xyz[point_idx, axis]
        box = first_child[box] + (coord - low[box, axis] > high[box, axis] - coord)


def _compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _traverse_tree(
    probes: Points,
    candidates: Points,
    levels: list[_TreeLevel],
    radius: float,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    n_candidates = len(candidates.ids)
    counts = np.zeros(len(probes.ids), np.int64)
    nearest = np.full(len(probes.ids), np.inf)
    window_start = np.searchsorted(candidates.time, probes.time - window, "left")
    window_end = np.searchsorted(candidates.time, probes.time, "right")
    # Active (probe, box) pairs. A counted box stays active while it may contain a nearer point.
    probe, box, is_counted = (
        np.arange(len(counts)),
        probes.tile,
        np.zeros(len(counts), bool),
    )
    for level in levels:
        position = probes.xyz.take(probe, axis=0)
        above_low = position - level.low.take(box, axis=0)
        below_high = level.high.take(box, axis=0) - position
        min_dist = _compute_norms(np.minimum(np.minimum(above_low, below_high), 0))
        is_contained = _compute_norms(np.maximum(above_low, below_high)) <= radius
        first_entry = np.searchsorted(
            level.entries, box * n_candidates + window_start[probe]
        )
        n_in_window = (
            np.searchsorted(level.entries, box * n_candidates + window_end[probe])
            - first_entry
        )
        is_active = (
            (n_in_window > 0)
            & (min_dist <= radius)
            & (~is_counted | (min_dist < nearest[probe]))
        )
        probe, position, box, is_counted, is_contained, first_entry, n_in_window = (
            values.compress(is_active, axis=0)
            for values in (
                probe,
                position,
                box,
                is_counted,
                is_contained,
                first_entry,
                n_in_window,
            )
        )

        # The window's earliest and latest points give an upper bound on the nearest distance, and
        # fully resolve a box with at most two points in the window.
        n_endpoints_in_radius = np.zeros(len(probe), np.int64)
        for entry in (first_entry, first_entry + n_in_window - 1):
            endpoint = level.entries[entry] % n_candidates
            distance = _compute_norms(position - candidates.xyz.take(endpoint, axis=0))
            n_endpoints_in_radius += distance <= radius
            is_neighbour = (distance <= radius) & (
                candidates.ids[endpoint] != probes.ids[probe]
            )
            np.minimum.at(nearest, probe[is_neighbour], distance[is_neighbour])
        n_matches = np.where(
            n_in_window <= 2,
            np.minimum(n_endpoints_in_radius, n_in_window),
            is_contained * n_in_window,
        )
        np.add.at(counts, probe[~is_counted], n_matches[~is_counted])

        descend = (n_in_window > 2) & (level.first_child[box] >= 0)
        probe, is_counted = np.tile(probe[descend], 2), np.tile(
            (is_counted | is_contained)[descend], 2
        )
        box = (level.first_child[box[descend]] + [[0], [1]]).ravel()
    return counts, nearest
