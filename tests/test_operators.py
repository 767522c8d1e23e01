"""Compare operators with brute-force results, using thresholds low enough to cover every code path."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerhouse.operators import box_tree
from offerhouse.operators.baskets import find_frequent_pairs
from offerhouse.operators.components import connected_components
from offerhouse.operators.joins import union_all
from offerhouse.operators.proximity import (
    assign_cells,
    assign_tiles,
    find_nearest_site,
    find_recent_neighbours,
)
from offerhouse.operators.ranking import mode_per_key
from offerhouse.operators.reuse import materialize
from offerhouse.operators.sequences import with_sequence_columns
from tests.comparing import assert_rows_equal


def test_mode_counts_nulls_but_prefers_non_null_on_ties(spark):
    rows = [(1, None), (1, None), (1, "a"), (2, None), (2, "b"), (2, "B"), (None, "c")]
    df = spark.createDataFrame(rows, "k int, v string")
    assert_rows_equal(mode_per_key(df, ["k"], "v"), [(1, None), (2, "B"), (None, "c")])


def test_union_all_matches_columns_and_nested_fields_by_name(spark):
    first_df = spark.sql("SELECT 1 AS a, struct(2 AS x) AS s")
    second_df = spark.sql("SELECT struct(3 AS y) AS s, 4 AS b")
    union_df = union_all([first_df, second_df, first_df]).select("a", "b", "s.x", "s.y")
    assert_rows_equal(
        union_df, [(1, None, 2, None), (1, None, 2, None), (None, 4, None, 3)]
    )


@pytest.mark.parametrize("heavy_rows", [2, 50, 10_000])
def test_sequence_columns_are_independent_of_skew_threshold(spark, heavy_rows):
    rng = Random(1)
    sizes = {"hot": 400, "warm": 60, "few": 3, "one": 1}
    groups = {
        key: sorted(rng.sample(range(-999, 999), size)) for key, size in sizes.items()
    }
    rows = [(key, t, t % 3) for key, times in groups.items() for t in times]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, w long")

    result_df = with_sequence_columns(
        df, ["k"], ["t"], carry=["w"], weight="w", heavy_rows=heavy_rows
    )
    expected = [
        (
            key,
            t,
            sum(u % 3 for u in times if u <= t),
            sum(u % 3 for u in times),
            previous_t,
            next_t,
        )
        for key, times in groups.items()
        for previous_t, t, next_t in zip([None, *times], times, [*times[1:], None])
    ]
    columns = (
        "k",
        "t",
        "position",
        "group_size",
        "previous.t AS before",
        "following.t AS after",
    )
    assert_rows_equal(result_df.selectExpr(*columns), expected)


def test_connected_components_handles_long_paths_hubs_and_isolated_nodes(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(300, 500), 200)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((599, spoke) for spoke in range(500, 600)),
        *((rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)),
    ]
    component_by_node = {node: {node} for node in range(810)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(edges, "a long, b long")
    result_df = connected_components(spark.range(810), "id", edges_df)
    assert_rows_equal(
        result_df, [(node, min(members)) for node, members in component_by_node.items()]
    )


@pytest.mark.parametrize("block_items", [4, 128])
def test_frequent_pair_counts_are_exact_for_any_basket_size(spark, block_items):
    rng = Random(3)
    baskets = [rng.sample(range(40), rng.choice([0, 1, 3, 6])) for _ in range(60)]
    baskets += [list(range(30))] * 2 + [list(range(10, 70)), [2, 1], [1, 2]]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_count = sum(map(bool, baskets))

    baskets_df = spark.createDataFrame([*zip(baskets), (None,)], "things array<int>")
    assert_rows_equal(
        find_frequent_pairs(baskets_df, "things", 3, block_items),
        [
            (
                a,
                b,
                n,
                item_counts[a],
                item_counts[b],
                n * basket_count / (item_counts[a] * item_counts[b]),
            )
            for (a, b), n in pair_counts.items()
            if n >= 3
        ],
    )


_SMALL_INTS = st.integers(-4, 4)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), _SMALL_INTS, _SMALL_INTS, _SMALL_INTS, st.booleans()
        ),
        max_size=80,
    )
)
def test_box_tree_matches_brute_force_search(rows):
    tile, x, y, time, is_candidate = np.array(rows, np.int64).reshape(-1, 5).T
    points = box_tree.Points(
        np.arange(len(x)), tile, np.column_stack([x, y, 0.0 * x]), time
    )
    counts, nearest_distances = box_tree.search_neighbours(
        points, points.take(is_candidate == 1), radius=5, window=3
    )

    distance = np.hypot(x[:, None] - x, y[:, None] - y)
    elapsed = time[:, None] - time
    is_match = (
        (tile[:, None] == tile) & (distance <= 5) & (0 <= elapsed) & (elapsed <= 3)
    )
    is_match &= is_candidate == 1
    neighbour_distances = np.where(
        is_match & ~np.eye(len(x), dtype=bool), distance, np.inf
    )
    assert counts.tolist() == is_match.sum(axis=1).tolist()
    assert nearest_distances == pytest.approx(
        neighbour_distances.min(axis=1, initial=np.inf)
    )


def _haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 12742 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))


def _generate_points(rng, n):
    """Sample points in a city, across the antimeridian, near the pole and at three hotspots."""
    samplers = (
        lambda: (rng.uniform(48.7, 49.0), rng.uniform(2.1, 2.5)),
        lambda: (rng.uniform(-0.1, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)),
        lambda: (rng.uniform(89.85, 90), rng.uniform(-180, 180)),
        lambda: rng.choice([(48.85, 2.35), (48.86, 2.36), (10.0, 10.0)]),
    )
    return [rng.choice(samplers)() for _ in range(n)]


@pytest.mark.parametrize("limits", [{}, {"block_rows": 15}, {"crowded_rows": 10}])
def test_recent_neighbours_are_exact_on_every_code_path(spark, limits):
    rng = Random(4)
    start = datetime(1969, 12, 10, tzinfo=UTC)
    week = timedelta(days=7)
    events = [
        (
            f"e{index}",
            rng.choice("aaab"),
            start + timedelta(days=rng.randrange(45)),
            *point,
        )
        for index, point in enumerate(_generate_points(rng, 700))
    ]
    expected = []
    for event_id, key, time, *point in events:
        recent_events = (
            e
            for e in events
            if e[0] != event_id and e[1] == key and time - week <= e[2] <= time
        )
        neighbour_distances = [
            km for e in recent_events if (km := _haversine_km(point, e[3:])) <= 10
        ]
        expected.append(
            (
                event_id,
                key,
                len(neighbour_distances),
                min(neighbour_distances, default=None),
            )
        )

    schema = "name string, k string, t timestamp, latitude double, longitude double"
    events_df = spark.createDataFrame(events, schema)
    assert_rows_equal(
        find_recent_neighbours(events_df, "name", "k", "t", 10.0, week, **limits),
        expected,
    )


def test_cell_visits_per_point_are_bounded_in_dense_tile(spark):
    def measure_rows_per_point(num_points, side):
        axes = (f"{side} * rand({seed}) AS {axis}" for seed, axis in enumerate("xy"))
        time_expr = "bigint(299 * rand(2))" if side > 10 else "0L"
        columns = ("id", "0 AS key", *axes, "50D AS z", f"{time_expr} AS time")
        points_df = materialize(spark.range(num_points).selectExpr(*columns))
        visits_df, counts_df = assign_cells(
            *assign_tiles(points_df, points_df, 10.0, 100), 10.0, 100, block_rows=500
        )
        origin_tile_filter = "is_probe AND cube_x = 0 AND cube_y = 0 AND period = 0"
        return (
            visits_df.filter(origin_tile_filter).count() / num_points,
            counts_df.count() / num_points,
        )

    # The tile has 4 x 4 x 4 cells; a point's search range spans at most 1.8 x 1.8 x 2.33 on average.
    assert measure_rows_per_point(20_000, side=99)[0] < 1.8 * 1.8 * 2.33
    visits_per_point, count_rows_per_point = measure_rows_per_point(20_000, side=5)
    assert count_rows_per_point > 4 * visits_per_point


def test_nearest_site_is_exact_and_breaks_ties_by_lowest_code(spark):
    rng = Random(5)
    sites = list(enumerate(_generate_points(rng, 40)))
    points = list(enumerate(_generate_points(rng, 200)))
    expected = []
    for point_id, point in points:
        km, code = min(
            (_haversine_km(point, coordinates), code) for code, coordinates in sites
        )
        expected.append((point_id, code, km) if km <= 4 else (point_id, None, None))

    def make_points_df(rows, id_column):
        schema = f"{id_column} int, latitude double, longitude double"
        return spark.createDataFrame(
            [(n, *coordinates) for n, coordinates in rows], schema
        )

    assert_rows_equal(
        find_nearest_site(
            make_points_df(points, "name"), "name", make_points_df(sites, "code"), 4.0
        ),
        expected,
    )
