import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from nightledger.geo import queries
from nightledger.operators import density
from tests import plain_python as plain
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    deduplicate_by_id,
    read_source,
    write_sources,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Synthetic listings in clusters of varying density, including co-located, polar and antimeridian points."""
    rng = random.Random(2)
    coords = (
        [(48.0, 2.0)] * 150
        + [(90.0, float(degrees)) for degrees in range(8)]
        + [(0.0, 180.0), (0.0, -180.0)]
    )
    for stddev, count in [
        (1e-7, 80),
        (1e-5, 120),
        (3e-4, 400),
        (2e-3, 250),
        (5e-2, 100),
    ]:
        coords += [
            (rng.gauss(48.0, stddev), rng.gauss(2.0, stddev)) for _ in range(count)
        ]
    coords += [(90 - rng.random() / 900, rng.uniform(-180, 180)) for _ in range(40)]
    coords += [
        (rng.gauss(0, 4e-4), rng.choice([-1, 1]) * (180 - rng.random() / 1000))
        for _ in range(40)
    ]
    listings = [
        {
            "id": listing_id,
            "latitude": lat,
            "longitude": lon,
            "room_type": rng.choice("AAAB"),
            "price": float(listing_id),
        }
        for listing_id, (lat, lon) in zip(
            rng.sample(range(10_000), len(coords)), coords
        )
    ]
    return write_sources(tmp_path_factory.mktemp("crowded"), listings=listings)


def read_unique_listings(folder: str) -> list[dict]:
    return sorted(
        deduplicate_by_id(read_source(folder, "listings")).values(),
        key=lambda row: row["id"],
    )


def read_geolocated_listings(folder: str) -> list[dict]:
    listings = [
        row
        for row in read_unique_listings(folder)
        if None not in (row["latitude"], row["longitude"])
    ]
    return [
        row
        for row in listings
        if abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180
    ]


def match_listings_to_features(folder: str) -> list[tuple[dict, list[dict]]]:
    listings = [
        row
        for row in read_unique_listings(folder)
        if None not in (row["latitude"], row["longitude"])
    ]
    points = np.array([complex(row["longitude"], row["latitude"]) for row in listings])
    return [
        (
            feature,
            [
                row
                for row, inside in zip(
                    listings, plain.points_in_polygons(feature["polygons"], points)
                )
                if inside
            ],
        )
        for feature in plain.parse_geojson_features(
            read_source(folder, "boundary_files")
        )
        if feature["polygons"] is not None
    ]


@pytest.mark.query("listing_boundary_match")
def test_listings_match_first_containing_polygon(result, folder):
    matches = {
        row["id"]: feature
        for feature, rows in reversed(match_listings_to_features(folder))
        for row in rows
    }
    details = deduplicate_by_id(read_source(folder, "listings_details"))
    expected = []
    for row in read_unique_listings(folder):
        feature = matches.get(row["id"], {})
        names = feature.get("neighbourhood"), details.get(row["id"], {}).get(
            "neighbourhood_cleansed"
        )
        matched, declared = (name and name.strip().lower() for name in names)
        names_match = None if None in names else matched == declared
        expected.append(
            (
                row["id"],
                feature.get("file_id"),
                feature.get("feature_no"),
                matched,
                declared,
                names_match,
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query("boundary_listing_density")
def test_computes_area_density_and_median_price_per_boundary(result, folder):
    expected = []
    for feature, rows in match_listings_to_features(folder):
        latitudes = [
            y for polygon in feature["polygons"] for ring in polygon for _, y in ring
        ] or [0]
        longitude_scale = math.cos(math.radians((min(latitudes) + max(latitudes)) / 2))
        area = plain.planar_area(feature["polygons"]) * 111.195**2 * longitude_scale
        prices = [row["price"] for row in rows if row["price"] is not None]
        metrics = (
            area,
            len(rows),
            len(rows) / area if area else None,
            statistics.median(prices) if prices else None,
        )
        expected.append(
            (
                feature["file_id"],
                feature["feature_no"],
                feature["neighbourhood"],
                *metrics,
            )
        )
    assert_rows_equal(result, expected)


def assert_nearest(result, folder: str) -> None:
    neighbours = defaultdict(list)
    for row in sorted(collect_dicts(result), key=lambda row: row["place"]):
        neighbours[row["listing_id"]].append(row)
    points = [
        row for row in read_geolocated_listings(folder) if row["room_type"] is not None
    ]
    index_by_id = {row["id"]: index for index, row in enumerate(points)}
    assert neighbours.keys() <= index_by_id.keys()
    room_types = np.array([row["room_type"] for row in points])
    for point, distances in zip(points, plain.pairwise_distances(points)):
        eligible = (room_types == point["room_type"]) & (distances <= 2000)
        eligible[index_by_id[point["id"]]] = False
        candidates = np.flatnonzero(eligible)
        nearest, rows = (
            candidates[np.argsort(distances[candidates], kind="stable")][:5],
            neighbours[point["id"]],
        )
        assert [row["place"] for row in rows] == list(range(1, len(nearest) + 1))
        assert len({row["neighbour_id"] for row in rows}) == len(rows)
        for row, expected in zip(rows, nearest):
            actual = index_by_id[row["neighbour_id"]]
            # Rounding may reorder distances less than a micrometre apart, but exact ties must keep the expected order.
            assert actual == expected or (
                eligible[actual]
                and 0 < abs(distances[actual] - distances[expected]) < 1e-6
            )
            assert row["distance_m"] == pytest.approx(distances[actual], abs=1e-6)
            assert (row["price"], row["neighbour_price"]) == (
                point["price"],
                points[actual]["price"],
            )


@pytest.mark.query("nearest_comparable_listings")
def test_nearest_neighbours_match_brute_force(result, folder):
    assert_nearest(result, folder)


def test_nearest_neighbours_handle_dense_clusters_pole_and_antimeridian(
    spark, crowded, as_if_large
):
    assert_nearest(queries.nearest_comparable_listings(spark, crowded), crowded)


def expected_hotspots(folder: str) -> list[tuple]:
    points = read_geolocated_listings(folder)
    ids = np.array([row["id"] for row in points])
    adjacency = plain.pairwise_distances(points) <= 50
    core = adjacency.sum(axis=1) >= 5
    clusters = plain.find_connected_components(
        ids[core].tolist(), ids[np.argwhere(adjacency & core & core[:, None])].tolist()
    )
    expected = []
    for listing_id, is_core, neighbour_mask in zip(ids.tolist(), core, adjacency):
        hotspot_id = min(
            (clusters[core_id] for core_id in ids[neighbour_mask & core].tolist()),
            default=None,
        )
        role = "core" if is_core else "noise" if hotspot_id is None else "border"
        expected.append((listing_id, int(neighbour_mask.sum()), role, hotspot_id))
    return expected


@pytest.mark.query("listing_hotspots")
def test_hotspots_match_brute_force(result, folder):
    assert_rows_equal(result, expected_hotspots(folder))


def test_hotspots_are_exact_when_dense_cells_are_expanded(spark, crowded, monkeypatch):
    monkeypatch.setattr(density, "CROWDED_SITES", 8)
    expected = expected_hotspots(crowded)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(queries.listing_hotspots(spark, crowded), expected)
