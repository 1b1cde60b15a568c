import itertools
from collections import Counter

import pytest

from nightledger.quality import queries
from tests.plain_python import edit_distance, find_connected_components
from tests.support import (
    assert_rows_equal,
    deduplicate_by_id,
    read_source,
    write_sources,
)


def normalize_name(name: str | None) -> str:
    return (name or "").strip().lower()


@pytest.mark.query("unmatched_neighbourhoods")
def test_unmatched_neighbourhoods_get_closest_match_by_edit_distance(result, folder):
    lookup = reversed(read_source(folder, "neighbourhoods"))
    boroughs = {
        name: row["neighbourhood_group"]
        for row in lookup
        if (name := normalize_name(row["neighbourhood"]))
    }
    details = deduplicate_by_id(read_source(folder, "listings_details")).values()
    expected = []
    for name, listing_count in Counter(
        normalize_name(row["neighbourhood_cleansed"]) for row in details
    ).items():
        if name and name not in boroughs:
            distance, closest = min(
                (edit_distance(name, candidate), candidate) for candidate in boroughs
            )
            expected.append(
                (
                    name,
                    listing_count,
                    *(
                        (closest, distance, boroughs[closest])
                        if distance <= 3
                        else [None] * 3
                    ),
                )
            )
    assert_rows_equal(result, expected)


def expected_groups(folder: str) -> list[tuple]:
    def is_duplicate(a: dict, b: dict) -> bool:
        location = a["latitude"], a["longitude"]
        same_location = None not in location and location == (
            b["latitude"],
            b["longitude"],
        )
        return (
            same_location
            or normalize_name(a["name"]) == normalize_name(b["name"]) != ""
        )

    listings = deduplicate_by_id(read_source(folder, "listings"))
    sorted_by_host = sorted(
        (row for row in listings.values() if row["host_id"] is not None),
        key=lambda row: row["host_id"],
    )
    pairs = (
        itertools.combinations(rows, 2)
        for _, rows in itertools.groupby(sorted_by_host, lambda row: row["host_id"])
    )
    groups = find_connected_components(
        listings,
        [
            (a["id"], b["id"])
            for host_pairs in pairs
            for a, b in host_pairs
            if is_duplicate(a, b)
        ],
    )
    group_sizes = Counter(groups.values())
    return [
        (listing_id, group_id, group_sizes[group_id])
        for listing_id, group_id in groups.items()
    ]


@pytest.mark.query("duplicate_listing_groups")
def test_duplicate_groups_match_pairwise_comparison(result, folder):
    assert_rows_equal(result, expected_groups(folder))


def test_transitive_name_and_location_matches_form_one_group(
    spark, tmp_path, as_if_large
):
    chain = [
        {
            "id": 7 * n % 11,
            "host_id": 1,
            "name": f"Title {(n + 1) // 2}",
            "latitude": float(n // 2),
            "longitude": 0.0,
        }
        for n in range(11)
    ]
    folder = write_sources(
        tmp_path, listings=[*chain, {**chain[0], "id": 50, "host_id": 2}]
    )
    assert_rows_equal(
        queries.duplicate_listing_groups(spark, folder),
        [(n, 0, 11) for n in range(11)] + [(50, 50, 1)],
    )
