"""Test graph and spatial operators against brute-force reference implementations."""

import math
import random

import pytest

from pannier.frames import create_small_df
from pannier.functions.sql import GEOHASH7, temporary_functions
from pannier.operators.graph import connected_components, trace_roots
from pannier.operators.grid import cluster_adjacent_cells
from pannier.operators.nearest import find_nearest_place
from pannier.operators.pagerank import pagerank
from tests import brute_force
from tests.support import bag


def test_trace_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -2),
        (-4, -5),
        (-5, -6),
        (-6, -4),
        (-7, -4),
        (-8, -7),
    ]
    parents_df = create_small_df(
        spark,
        [(0, None), (1000, 999), (1001, 1000), *chain, *cycles],
        "node BIGINT, parent BIGINT",
    )
    expected = [(n, 0, n) for n in range(300)] + [(1000, 1000, 0), (1001, 1000, 1)]
    assert bag(trace_roots(parents_df)) == bag(
        expected + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    star_edges = [(999, n) for n in range(900, 950)]
    edges = [*zip(path, path[1:]), *random_edges, *star_edges, *star_edges]
    components_df = connected_components(
        create_small_df(spark, [*edges, (5000, 5000)], "a BIGINT, b BIGINT")
    )
    assert bag(components_df) == bag(
        list(brute_force.components((a, b) for a, b in edges if a != b).items())
    )


@pytest.mark.parametrize(("rows_per_task", "damping"), [(1000, 0.85), (4, 0.3)])
def test_pagerank_matches_exact_solution(spark, rows_per_task, damping):
    rng, nodes = random.Random(2), list(range(-5, 35))
    edges = [
        (rng.randrange(20), rng.randrange(25), rng.randint(1, 50)) for _ in range(60)
    ] + [(30, 31, 1), (31, 30, 1)]
    ranks = pagerank(
        create_small_df(spark, [(node,) for node in nodes], "node BIGINT"),
        create_small_df(spark, edges, "source BIGINT, target BIGINT, weight BIGINT"),
        damping,
        rows_per_task=rows_per_task,
    ).collect()
    expected = brute_force.exact_pagerank(nodes, edges, damping)
    assert {row.node: row.score for row in ranks} == pytest.approx(expected, abs=1e-10)
    assert all(
        row.out_weight
        == sum(weight for source, _, weight in edges if source == row.node)
        for row in ranks
    )


def test_adjacent_cells_are_clustered_across_tiles(spark):
    rng = random.Random(3)
    random_cells = {(rng.randint(-20, 20), rng.randint(236, 276)) for _ in range(750)}
    diagonal_cells = {
        (1024 + n, sign * n - (sign < 0)) for n in range(-600, 600) for sign in (1, -1)
    }
    corner_cells = {
        (2047, 2048),
        (2048, 2047),
        (-90_000, -180_000),
        (90_000, 180_000),
        (90_000, -180_000),
    }
    cells = random_cells | diagonal_cells | corner_cells

    cluster_by_cell = {
        (row.y, row.x): row.cluster
        for row in cluster_adjacent_cells(
            create_small_df(spark, cells, "y INT, x INT")
        ).collect()
    }

    min_cell_by_cluster = {
        cluster: cell for cell, cluster in sorted(cluster_by_cell.items(), reverse=True)
    }
    assert {
        cell: min_cell_by_cluster[cluster] for cell, cluster in cluster_by_cell.items()
    } == brute_force.cell_clusters(cells)


def haversine_metres(a, b) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    half_chord_squared = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, half_chord_squared)))


@pytest.mark.parametrize("place_count", [1, 3, 400])
def test_nearest_place_matches_brute_force(spark, place_count):
    rng = random.Random(4)

    def random_position():
        lat, lon, spread = rng.choice(
            [(52.9, 0, 0.02), (-16, 180, 0.05), (89.5, 0, 0.5), (0, 0, 90)]
        )
        return (
            lat + rng.uniform(-spread, spread),
            (lon + 2 * rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    places = [random_position() for _ in range(place_count)] * 2
    antipode = (-places[0][0], places[0][1] % 360 - 180)
    points = [random_position() for _ in range(600)] + [
        places[0],
        antipode,
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, 0.0),
    ]

    matches = find_nearest_place(
        create_small_df(
            spark,
            [(n, *point) for n, point in enumerate(points)] * 2,
            "point INT, lat DOUBLE, lon DOUBLE",
        ),
        create_small_df(
            spark,
            [(n, *place) for n, place in enumerate(places)],
            "place INT, lat DOUBLE, lon DOUBLE",
        ),
        "point",
        "place",
    ).collect()

    assert sorted(row.point for row in matches) == list(range(len(points)))
    for row in matches:
        distance, place = min(
            (haversine_metres(points[row.point], position), n)
            for n, position in enumerate(places)
        )
        assert (row.place, row.distance_m) == (
            place,
            pytest.approx(distance, rel=1e-7, abs=1e-6),
        )


def test_geohash_handles_known_boundary_and_invalid_coordinates(spark):
    cases = [
        (57.64911, 10.40744, "u4pruyd"),
        (0.0, -0.0, "s000000"),
        (-1e-300, -1e-300, "7zzzzzz"),
        (45.0, 90.0, "y000000"),
        (math.nextafter(45, 0), math.nextafter(90, 0), "tzzzzzz"),
        (90.0, 180.0, "zzzzzzz"),
        (-90.0, -180.0, "0000000"),
        (999.0, 0.0, None),
        (0.0, math.nan, None),
        (None, 0.0, None),
    ]
    positions_df = create_small_df(
        spark, cases, "lat DOUBLE, lon DOUBLE, expected STRING"
    )
    with temporary_functions(spark, GEOHASH7):
        assert bag(positions_df.selectExpr("lat", "lon", "geohash7(lat, lon)")) == bag(
            cases
        )
