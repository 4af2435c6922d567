"""Tests for point-in-polygon checks, distance joins and site selection against brute-force references."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    make_bbox_ring,
    run_reference_sql,
    distance_km,
    make_geojson_feature,
    make_df,
    collect_rows,
)
from zoneload.operators import joins
from zoneload.operators.polygons import PolygonIndex, compute_edge_distances
from zoneload.operators.proximity import (
    cluster_by_distance,
    find_nearest_neighbours,
    sum_within_radius,
)
from zoneload.plans.maps.markers import read_boundary
from zoneload.plans.maps.placement import centre_placement, choose_sites
from zoneload.plans.maps.repairs import find_position_repairs, repaired_positions
from zoneload.sources.geojson import extract_feature_edges

POINT_SCHEMA = (
    "pincode string, latitude double, longitude double, EMA_i double, z_score double"
)


@pytest.fixture(params=["broadcast", "shuffled"])
def join_method(request, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("many_tasks")
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture(scope="module")
def points():
    """Generate a dense cluster, duplicate coordinates, sparse points, and clusters at the antimeridian and North Pole."""
    rng = random.Random(5)
    positions = [(rng.gauss(28.6, 0.02), rng.gauss(77.2, 0.02)) for _ in range(250)]
    positions += [(28.7, 77.3)] * 200
    positions += [(rng.gauss(28.6, 0.8), rng.gauss(77.2, 0.8)) for _ in range(200)]
    positions += [
        (rng.gauss(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.8, 180))
        for _ in range(20)
    ]
    positions += [(rng.uniform(89.8, 90), rng.uniform(-180, 180)) for _ in range(20)]
    rng.shuffle(positions)
    return [
        (f"{n:06d}", *position, float(rng.randrange(1, 6)), rng.gauss(0.5, 1))
        for n, position in enumerate(positions)
    ]


def make_edges_df(spark, *polygons):
    return extract_feature_edges(
        make_df(
            spark,
            [(0, make_geojson_feature("shape", *polygons))],
            "feature_no long, geojson string",
        )
    )


@pytest.mark.usefixtures("join_method")
def test_point_in_polygon_handles_holes_islands_edges_and_vertices(spark):
    edges_df = make_edges_df(
        spark,
        [make_bbox_ring(0, 0, 10, 10), make_bbox_ring(4, 4, 7, 7)],
        [[(20, 0), (22, 4), (24, 0)]],
        [make_bbox_ring(5, 5, 6, 6)],
    )
    inside = [(2, 2), (2, 4), (8, 7), (22, 1), (5.5, 5.5), (9.999, 9.999)]
    outside = [
        (4.5, 5),
        (4, 5),
        (0, 5),
        (5, 0),
        (10, 10),
        (15, 4),
        (21, 2),
        (22, 4),
        (5, 6),
        (-1, 10),
        (1e300, 1e300),
    ]
    points_df = make_df(
        spark, [*inside, *outside, (None, 2)], "longitude double, latitude double"
    )
    flagged = PolygonIndex.of(edges_df).flag_inside(points_df).collect()
    assert len(flagged) == len(inside) + len(outside) + 1
    assert {(x, y) for x, y, is_inside in flagged if is_inside} == set(inside)


def test_empty_boundary_flags_all_non_null_positions_as_inside(spark):
    edges_df = extract_feature_edges(
        make_df(spark, [], "feature_no long, geojson string")
    )
    points_df = make_df(
        spark, [(1.0, 2.0), (None, 2.0)], "longitude double, latitude double"
    )
    assert_same_rows(
        PolygonIndex.of(edges_df).flag_inside(points_df),
        [(1.0, 2.0, True), (None, 2.0, False)],
    )


def test_invalid_coordinates_are_repaired(spark):
    # Synthetic offices. Every repairable position resolves to 28.5 N, 77.25 E.
    offices = [
        ("1", "28.5", "77.25"),
        ("1", "77.25", "28.5"),
        ("2", "77.25", "28.5"),
        ("2", "28.5N", "77.25E"),
        ("2.0", "28.5", "77.25"),
        ("2", "20", "80"),
        ("3", "28,5", "77,25"),
        ("4", "28°30'0\"", "77° 15' 0.0\" E"),
        ("5", "77.25", "28.5N"),
        ("6", "28.5S", "77.25"),
        ("6", "NA", None),
        ("6", "0", "0"),
        (None, "28,5", "77,25"),
    ]
    schema = "line_no long, pincode string, latitude string, longitude string, district string, statename string"
    directory_df = make_df(
        spark, [(n, *office, "D", "S") for n, office in enumerate(offices)], schema
    )
    expected_repairs = [
        ("2", 4, "other_office"),
        ("3", 6, "notation"),
        ("4", 7, "notation"),
        ("5", 8, "swapped"),
    ]
    repairs_df = find_position_repairs(
        directory_df,
        PolygonIndex.of(make_edges_df(spark, [make_bbox_ring(70, 10, 90, 35)])),
    )
    assert_same_rows(
        repairs_df, [(*repair, 28.5, 77.25) for repair in expected_repairs]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_repairs_cover_every_unmapped_pincode_with_office_inside_boundary(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    inside_line_nos = {
        row[0]
        for row in collect_rows(run_reference_sql(data_dir, "offices_within_boundary"))
        if row[-1]
    }
    expected = {}
    for line_no, pincode, _, kept_line_no in sorted(
        collect_rows(run_reference_sql(data_dir, "directory_row_audit"))
    ):
        if (
            pincode
            and line_no in inside_line_nos
            and kept_line_no not in inside_line_nos
        ):
            expected.setdefault(pincode, line_no)
    repairs = (
        read_boundary(spark, data_dir)
        .flag_inside(repaired_positions(spark, data_dir))
        .collect()
    )
    assert (
        expected
        and {
            row.pincode: row.line_no for row in repairs if row.repair == "other_office"
        }
        == expected
    )
    assert all(row.is_inside for row in repairs)


def test_non_polygon_geometries_are_rejected(spark):
    point = '{"geometry": {"type": "Point", "coordinates": [1, 2]}}'
    with pytest.raises(PySparkException, match="found Point"):
        extract_feature_edges(
            make_df(spark, [(0, point)], "feature_no long, geojson string")
        ).collect()


@pytest.mark.usefixtures("join_method")
def test_nearest_edge_distances_match_brute_force(spark):
    rng = random.Random(6)
    polar_coords = [(rng.uniform(4, 5), n * math.tau / 900) for n in range(900)]
    ring = [
        (radius * math.cos(angle), radius * math.sin(angle))
        for radius, angle in polar_coords
    ]
    edges_df = make_edges_df(spark, [ring], [[(7, -9), (7, -9), (30, 9), (7, 9)]])
    positions = [(rng.uniform(-12, 35), rng.uniform(-12, 12)) for _ in range(80)] + [
        (0.0, 0.0),
        ring[3],
        (3e8, -2e7),
    ]

    def distance_to_segment(x, y, x1, y1, x2, y2):
        point = complex(x - x1, y - y1)
        edge = complex(x2 - x1, y2 - y1)
        return (
            abs(point - edge * min(max((point / edge).real, 0), 1))
            if edge
            else abs(point)
        )

    segments = collect_rows(edges_df.select("x1", "y1", "x2", "y2"))
    expected = [
        (
            *position,
            min(distance_to_segment(*position, *segment) for segment in segments),
        )
        for position in positions
    ]
    assert_same_rows(
        compute_edge_distances(
            make_df(spark, positions * 2, "longitude double, latitude double"), edges_df
        ),
        expected,
    )


@pytest.mark.usefixtures("join_method")
@pytest.mark.parametrize("radius_km", [2.0, 15.0])
def test_sum_within_radius_matches_brute_force(spark, points, radius_km):
    points_df = make_df(spark, points, POINT_SCHEMA)
    expected = []
    for centre in {point[1:3] for point in points}:
        nearby_scores = [
            point[4] for point in points if distance_km(centre, point[1:3]) <= radius_km
        ]
        expected.append((*centre, len(nearby_scores), sum(nearby_scores)))
    assert_same_rows(
        sum_within_radius(
            points_df, points_df, radius_km, n=lit(1), z_sum=col("z_score")
        ),
        expected,
    )


@pytest.mark.usefixtures("join_method")
def test_nearest_neighbours_match_brute_force(spark, points):
    centres, targets = points[:150], points[150:]
    expected = []
    for centre in {point[1:3] for point in centres}:
        distances = [
            (pincode, distance_km(centre, position))
            for pincode, *position, _, _ in targets
        ]
        neighbours = sorted(
            (pair for pair in distances if pair[1] <= 30),
            key=lambda pair: (round(pair[1], 6), pair[0]),
        )
        expected += [
            (*centre, *pair, rank + 1) for rank, pair in enumerate(neighbours[:3])
        ]
    candidates_df = make_df(spark, targets, POINT_SCHEMA).drop("EMA_i", "z_score")
    assert_same_rows(
        find_nearest_neighbours(
            make_df(spark, centres, POINT_SCHEMA), candidates_df, "pincode", 3, 30.0
        ),
        expected,
    )


@pytest.mark.usefixtures("join_method")
def test_distance_clusters_match_connected_components(spark, points):
    unvisited = {point[0]: point[1:3] for point in points}
    expected = []
    while unvisited:
        cluster_id = min(unvisited)
        members = [(cluster_id, unvisited.pop(cluster_id))]
        for _, position in members:
            neighbours = [
                pincode
                for pincode, other in unvisited.items()
                if distance_km(position, other) <= 20
            ]
            members += [(pincode, unvisited.pop(pincode)) for pincode in neighbours]
        expected += [(pincode, cluster_id) for pincode, _ in members]
    clusters_df = cluster_by_distance(
        make_df(spark, points, POINT_SCHEMA), "pincode", 20.0
    )
    assert_same_rows(clusters_df.select("pincode", "cluster_id"), expected)


def reference_greedy_sites(points, max_sites):
    uncovered = {pincode: load for pincode, _, _, load, z in points if z >= 1}
    demand_points = [point for point in points if point[0] in uncovered]
    coverage = {
        a[0]: [b[0] for b in demand_points if distance_km(a[1:3], b[1:3]) <= 20]
        for a in points
    }
    selected = []
    while len(selected) < max_sites:
        gains = {
            pincode: sum(uncovered.get(other, 0) for other in neighbours)
            for pincode, neighbours in coverage.items()
        }
        best_site = min(gains, key=lambda pincode: (-round(gains[pincode], 4), pincode))
        if gains[best_site] <= 0:
            break
        covered = [
            uncovered.pop(pincode)
            for pincode in coverage[best_site]
            if pincode in uncovered
        ]
        selected.append((len(selected) + 1, best_site, len(covered), gains[best_site]))
    return selected


@pytest.mark.parametrize("sites", [1, 15, 500])
def test_choose_sites_matches_sequential_greedy(spark, points, sites):
    assert_same_rows(
        choose_sites(make_df(spark, points, POINT_SCHEMA), sites),
        reference_greedy_sites(points, sites),
    )


def test_choose_sites_handles_negative_loads(spark, points):
    shifted = [
        (pincode, latitude, longitude, load - 3.25, z)
        for pincode, latitude, longitude, load, z in points
    ]
    assert_same_rows(
        choose_sites(make_df(spark, shifted, POINT_SCHEMA), 6),
        reference_greedy_sites(shifted, 6),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_centre_placement_matches_sequential_greedy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    map_points = run_reference_sql(data_dir, "map_points").select(
        ["pincode", "latitude", "longitude", "EMA_i", "z_score"]
    )
    assert_same_rows(
        centre_placement(spark, data_dir),
        reference_greedy_sites(collect_rows(map_points), 15),
    )
