"""Exact searches by great-circle distance.

Space is cut into cubes, and a point meets only the cubes within its reach. Cubes have no seam at
longitude 180 and do not shrink toward the poles, as cells of degrees would.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from offerhouse.functions import pushdown_barrier
from offerhouse.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from offerhouse.operators import box_tree
from offerhouse.operators.joins import broadcast_if_small
from offerhouse.operators.reuse import checkpoint, materialize
from offerhouse.operators.sequences import with_sequence_columns
from offerhouse.session import register_pickle_by_value

BLOCK_ROWS = 100_000
HOT_SITE_ROWS = 50_000

_AXES = ["x", "y", "z"]
_CUBE_KEYS = ["cube_x", "cube_y", "cube_z"]
_TILE_KEYS = ["key", *_CUBE_KEYS, "period"]
_CELL_KEYS = [*_TILE_KEYS, "cell"]
_DIMENSIONS = [*_AXES, "time"]

# A tile spans this many radii and time windows. The wider, the fewer points lie near a border.
_TILE_RADII, _TILE_WINDOWS = 10, 3


def _assign_cubes(
    points: DataFrame, side_km: float, reach_km: float = 0.0
) -> DataFrame:
    """Each point once for every cube within its reach; without a reach, for its own cube."""
    for axis, cube in zip(_AXES, _CUBE_KEYS):
        low, high = (
            f"floor(({axis} {sign} {reach_km}D) / {side_km}D)" for sign in "-+"
        )
        cubes = f"explode(sequence({low}, {high}))" if reach_km else low
        points = points.selectExpr("*", f"{cubes} AS {cube}")
    return points


def find_nearest_site(
    points: DataFrame, point_id: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """For each point, the other columns of the nearest site within the radius, and ``distance_km``.

    Both sides have a ``latitude`` and a ``longitude``. Ties go to the site whose columns sort
    first, and a point with no site in reach gets nulls. Each point is measured against the sites
    around it, so these should be a gazetteer and not grow with the points.
    """
    attributes = [
        name for name in sites.columns if name not in ("latitude", "longitude")
    ]
    position = cartesian_km("latitude", "longitude")
    reaches = _assign_cubes(
        sites.withColumns(position), radius_km, radius_km
    ).selectExpr(
        f"struct({', '.join(_CUBE_KEYS)}) AS site_cube",
        f"struct({', '.join(sites.columns)}) AS site",
    )
    distance = distance_km("latitude", "longitude", "site.latitude", "site.longitude")
    in_reach = (struct(*_CUBE_KEYS) == col("site_cube")) & (distance <= radius_km)
    match = struct(
        distance.alias("distance_km"), *(f"site.{name}" for name in attributes)
    )
    return (
        _assign_cubes(points.withColumns(position), radius_km)
        .join(broadcast_if_small(reaches), in_reach, "left")
        .groupBy(point_id)
        .agg(F.min(when(isnotnull("site"), match)).alias("best"))
        .select(point_id, *(f"best.{name}" for name in (*attributes, "distance_km")))
    )


def find_recent_neighbours(
    events: DataFrame,
    event_id: str,
    key: str,
    time: str,
    radius_km: float,
    window: timedelta,
    block_rows: int = BLOCK_ROWS,
    crowded_rows: int = HOT_SITE_ROWS,
) -> DataFrame:
    """For each event, the others with its ``key`` within the radius and the ``window`` up to it.

    Returns the id, the key, ``n_neighbours`` and ``nearest_km``. Events have unique ids, a
    ``latitude`` and a ``longitude``, and no nulls.

    Pairs of events are never formed. A spot that holds more than ``crowded_rows`` events of a key
    is answered from a running count. All other events are searched tile by tile, and a tile with
    more than ``block_rows`` is cut into cells by space and time. An event visits only the cells on
    the rim of its range and those that may hold its nearest; the others are merely counted.
    """
    reach = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    span = window // timedelta(microseconds=1)
    points = materialize(
        events.withColumns(cartesian_km("latitude", "longitude")).selectExpr(
            f"{event_id} AS id", f"{key} AS key", *_AXES, f"unix_micros({time}) AS time"
        )
    )
    spot = ["key", *_AXES]
    crowded = checkpoint(
        points.groupBy(*spot)
        .count()
        .where(f"count > {crowded_rows}")
        .select(*spot, monotonically_increasing_id().alias("site"))
    )
    if crowded.isEmpty():
        found = _search_tiles(points, points, reach, span, block_rows)
    else:
        sited = points.join(broadcast_if_small(crowded), spot, "left")
        scattered = sited.where("site IS NULL").drop("site")
        found = _search_tiles(points, scattered, reach, span, block_rows).unionByName(
            _count_at_hot_sites(
                points, sited.where("site IS NOT NULL"), crowded, reach, span
            )
        )
    diameter = 2 * EARTH_RADIUS_KM
    return found.groupBy(col("id").alias(event_id), col("key").alias(key)).agg(
        # Every event has found itself exactly once.
        expr("sum(n) - 1 AS n_neighbours"),
        (diameter * asin(F.min("chord") / diameter)).alias("nearest_km"),
    )


def _search_tiles(
    points: DataFrame, candidates: DataFrame, reach: float, span: int, block_rows: int
) -> DataFrame:
    """What each point finds in each block of candidates: ``n``, and the shortest ``chord``."""

    def search(bundle: pd.DataFrame) -> pd.DataFrame:
        everything = box_tree.Points(
            ids=pd.factorize(bundle["id"])[0],
            tile=bundle.groupby([*_CELL_KEYS, "block"], sort=False).ngroup().to_numpy(),
            xyz=bundle[_AXES].to_numpy(),
            time=bundle["time"].to_numpy(),
        )
        is_probe = bundle["is_probe"].to_numpy()
        n, chord = box_tree.search_neighbours(
            everything.take(is_probe), everything.take(~is_probe), reach, span
        )
        chord = np.where(np.isfinite(chord), chord, np.nan)
        return bundle.loc[is_probe, ["id", "key"]].assign(n=n, chord=chord)[n > 0]

    register_pickle_by_value(box_tree.__name__)
    visits, counted = assign_cells(
        *assign_tiles(points, candidates, reach, span), reach, span, block_rows
    )
    rows, n_large_blocks = _salt_hot_cells(visits, block_rows)
    # Most cells are tiny, so each task gets a bundle of them. A large cell's blocks are dealt out
    # to consecutive bundles.
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_bundles = max(cores, points.count() // block_rows + n_large_blocks)
    bundle = f"int(pmod(hash({', '.join(_CELL_KEYS)}) + block, {n_bundles})) AS bundle"
    result = points.selectExpr(
        "id", "key", "bigint(NULL) AS n", "double(NULL) AS chord"
    ).schema
    return (
        rows.selectExpr("id", *_AXES, "time", "is_probe", *_CELL_KEYS, "block", bundle)
        .repartitionById(n_bundles, "bundle")
        .groupBy("bundle")
        .applyInPandas(search, result)
        .unionByName(counted, allowMissingColumns=True)
    )


def assign_tiles(
    points: DataFrame, candidates: DataFrame, reach: float, span: int
) -> tuple[DataFrame, DataFrame]:
    """Each point as a probe in every tile that it reaches, and each candidate in its own tile."""
    side = _TILE_RADII * reach
    length = _TILE_WINDOWS * span
    probes = _assign_cubes(points, side, reach).selectExpr(
        "*",
        "true AS is_probe",
        f"explode(sequence((time - {span}) DIV {length}, time DIV {length})) AS period",
    )
    at_home = _assign_cubes(candidates, side).selectExpr(
        "*", "false AS is_probe", f"time DIV {length} AS period"
    )
    return probes, at_home


def assign_cells(
    probes: DataFrame, candidates: DataFrame, reach: float, span: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """The rows that must meet in each ``cell``, and the ``n`` that probes find without a visit.

    A tile of ordinary size is a single cell.
    """
    probes, candidates = (
        side.selectExpr("*", "0L AS cell") for side in (probes, candidates)
    )
    large = checkpoint(
        candidates.groupBy(*_TILE_KEYS).count().where(f"count > {block_rows}")
    )
    if large.isEmpty():
        return probes.unionByName(candidates), probes.selectExpr(
            "id", "key", "0L AS n"
        ).limit(0)

    large = broadcast_if_small(large)
    ordinary = probes.unionByName(candidates).join(large, _TILE_KEYS, "left_anti")
    residents, boxes = _subdivide_cells(
        candidates.join(large, _TILE_KEYS, "semi"), reach, span, block_rows
    )
    by_tile = boxes.groupBy(*_TILE_KEYS).agg(
        collect_list(struct("cell", "n", "box")).alias("cells")
    )
    met = _find_cells_in_range(
        probes.drop("cell").join(broadcast_if_small(by_tile), _TILE_KEYS), reach, span
    )
    visits = met.where("NOT is_counted").select(probes.columns)
    counted = met.where("is_counted").select("id", "key", "n")
    return ordinary.unionByName(residents).unionByName(visits), counted


def _subdivide_cells(
    candidates: DataFrame, reach: float, span: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Halve cells along their long sides until none is large. Also gives each one's ``box``."""
    ends = (
        f"min({name}) AS low_{name}, max({name}) AS high_{name}" for name in _DIMENSIONS
    )
    summary = count("*").alias("n"), expr(f"struct({', '.join(ends)}) AS box")
    units = dict.fromkeys(_AXES, reach) | {"time": span}
    sides = {
        name: f"(box.high_{name} - box.low_{name}) / {unit}D"
        for name, unit in units.items()
    }
    longest = f"greatest({', '.join(sides.values())})"
    halves = ", ".join(
        f"1.5 * {side} >= {longest} AND {name} - box.low_{name} > box.high_{name} - {name}"
        for name, side in sides.items()
    )
    while True:
        candidates = materialize(candidates)
        boxes = checkpoint(candidates.groupBy(*_CELL_KEYS).agg(*summary))
        large = boxes.where(f"n > {block_rows} AND {longest} > 0").drop("n")
        if large.isEmpty():
            return candidates, boxes
        candidates = candidates.join(broadcast_if_small(large), _CELL_KEYS, "left")
        cell = expr(f"if(box IS NULL, cell, xxhash64(cell, {halves}))")
        candidates = candidates.withColumn("cell", cell).drop("box")


def _find_cells_in_range(probes: DataFrame, reach: float, span: int) -> DataFrame:
    """Each probe once for each of its tile's ``cells`` that it reaches.

    A cell ``is_counted`` if it lies wholly in range, and wholly beyond another such cell.
    """

    def distance(leg: str) -> str:
        gaps = (
            f"c.box.low_{axis} - {axis}, {axis} - c.box.high_{axis}" for axis in _AXES
        )
        return f"sqrt({' + '.join(f'pow({leg.format(both)}, 2)' for both in gaps)})"

    # Rounding must never settle a cell that the search would judge otherwise.
    closest = f"{distance('greatest({}, 0)')} * (1 - 1e-9)"
    farthest = f"{distance('least({})')} * (1 + 1e-9)"
    overlaps = f"c.box.low_time <= time AND c.box.high_time >= time - {span}"
    is_whole = f"c.box.low_time >= time - {span} AND c.box.high_time <= time"
    reached = f"""transform(
        filter(cells, c -> {overlaps} AND {closest} <= {reach}D),
        c -> struct(c.cell AS cell, c.n AS n, {closest} AS closest,
            if({is_whole}, {farthest}, NULL) AS farthest))"""
    nearest_within = "array_min(transform(cells, c -> if(c.n > 1, c.farthest, NULL)))"
    is_counted = f"(farthest <= {reach}D AND closest > nearest_within) IS TRUE"
    return (
        probes.withColumn("cells", pushdown_barrier(expr(reached)))
        .withColumn("nearest_within", pushdown_barrier(expr(nearest_within)))
        .selectExpr("* EXCEPT (cells)", "inline(cells)")
        .withColumn("is_counted", expr(is_counted))
    )


def _salt_hot_cells(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Add ``block``, and tell how many blocks the much-visited cells have in all.

    The probes of such a cell are split among blocks, each of which gets all its candidates.
    """
    blocks = expr(f"ceil(count_if(is_probe) / {block_rows}) AS blocks")
    busy = checkpoint(rows.groupBy(*_CELL_KEYS).agg(blocks).where("blocks > 1"))
    (n_blocks,) = busy.agg(F.sum("blocks")).first()
    if not n_blocks:
        return rows.selectExpr("*", "0L AS block"), 0

    rows = rows.join(broadcast_if_small(busy), _CELL_KEYS, "left").fillna(1, "blocks")
    own = "if(is_probe, array(pmod(xxhash64(id), blocks)), sequence(0L, blocks - 1))"
    return rows.selectExpr("*", f"explode({own}) AS block"), n_blocks


def _count_at_hot_sites(
    points: DataFrame, residents: DataFrame, sites: DataFrame, reach: float, span: int
) -> DataFrame:
    """What each point finds at each crowded site in reach.

    The two ends of its window are slipped into the site's timeline, and ``n`` is the difference
    between the running counts there.
    """
    reaches = _assign_cubes(sites, reach, reach).selectExpr(
        "key", *_CUBE_KEYS, "site", "struct(x, y, z) AS spot"
    )
    window_ends = (
        _assign_cubes(points, reach)
        .join(broadcast_if_small(reaches), ["key", *_CUBE_KEYS])
        .selectExpr("*", "hypot(x - spot.x, hypot(y - spot.y, z - spot.z)) AS chord")
        .where(col("chord") <= reach)
        .selectExpr(
            "site",
            "id",
            "key",
            "chord",
            "true AS is_end",
            f"stack(2, time, 1, time - {span} - 1, -1) AS (time, sign)",
            "0L AS arrivals",
        )
    )
    arrivals = residents.groupBy("site", "time").agg(
        lit(False).alias("is_end"), count("*").alias("arrivals")
    )
    timeline = window_ends.unionByName(arrivals, allowMissingColumns=True)
    return (
        with_sequence_columns(
            timeline, ["site"], ["time", "is_end", "id"], weight="arrivals"
        )
        .where("is_end")
        .groupBy("id", "key", "site", "chord")
        .agg(expr("sum(sign * position) AS n"))
        .selectExpr(
            "id", "key", "n", "if(n > if(chord = 0, 1, 0), chord, NULL) AS chord"
        )
    )
