"""Simple, unoptimized reference implementations used to verify the library's results."""

import csv
import io
import json
import math
import re
from collections.abc import Hashable, Iterable
from datetime import date

import numpy as np

from nightledger.functions.text import MISSING_MARKERS
from tests.messy_sources import BOM

csv.field_size_limit(1 << 30)


def read_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def read_integer(text: str | None) -> int | None:
    digits = (text or "").strip()
    return (
        int(digits)
        if re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
        else None
    )


def read_decimal(text: str | None) -> float | None:
    digits = (text or "").strip()
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", digits, re.ASCII)
    return float(digits) if is_number and math.isfinite(float(digits)) else None


def read_price(text: str | None) -> float | None:
    return read_decimal(re.sub("[$,]", "", text or ""))


def parse_csv_rows(body: str) -> tuple[list[str], list[list[str | None]]]:
    """Return the header and records, truncating or padding records to the header width. Missing values become None."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(body.removeprefix(BOM), newline=""))
        if row
    ] or [[]]
    padded = [(record + [""] * len(header))[: len(header)] for record in records]
    return header, [
        [None if field in MISSING_MARKERS else field for field in record]
        for record in padded
    ]


def parse_csv_records(
    files: Iterable[dict], source: str, columns: Iterable[str]
) -> list[dict]:
    """Return a source's CSV records as raw string fields, with ``file_id`` and ``record_no`` added."""
    rows = []
    for file in files:
        if file["file_name"] == f"{source}.csv":
            header, records = parse_csv_rows(file["body"])
            header = (
                [name.strip().lower() for name in header]
                if source == "neighbourhoods"
                else header
            )
            for record_no, record in enumerate(records, 1):
                fields = {
                    name: record[header.index(name)] if name in header else None
                    for name in columns
                }
                rows.append(
                    {"file_id": file["file_id"], "record_no": record_no, **fields}
                )
    return rows


def parse_geojson_features(files: Iterable[dict]) -> list[dict]:
    rows = []
    for file in files:
        try:
            document = json.loads(file["body"])
        except ValueError:
            continue
        if isinstance(document, dict) and document.get("type") == "FeatureCollection":
            for feature_no, feature in enumerate(document["features"], 1):
                properties = feature["properties"] or {}
                geometry = feature["geometry"] or {}
                coordinates = geometry.get("coordinates")
                rows.append(
                    {
                        "file_id": file["file_id"],
                        "feature_no": feature_no,
                        "neighbourhood": properties.get("neighbourhood"),
                        "neighbourhood_group": properties.get("neighbourhood_group"),
                        "geometry_type": geometry.get("type"),
                        "polygons": {
                            "Polygon": [coordinates],
                            "MultiPolygon": coordinates,
                        }.get(geometry.get("type")),
                    }
                )
    return rows


def points_in_polygons(polygons: list, points: np.ndarray) -> np.ndarray:
    """Return a mask of the points (given as complex numbers) inside any polygon, using the winding number test."""

    def ring_contains(ring: list) -> np.ndarray:
        vectors = np.array([complex(x, y) for x, y, *_ in ring])[:, None] - points
        return (
            np.abs(np.angle(np.roll(vectors, -1, axis=0) * vectors.conj()).sum(axis=0))
            > math.pi
        )

    inside = np.zeros(len(points), bool)
    for exterior, *holes in filter(None, polygons):
        inside |= ring_contains(exterior) & ~np.any(
            [ring_contains(hole) for hole in holes], axis=0
        )
    return inside


def planar_area(polygons: list) -> float:
    def ring_area(ring: list) -> float:
        vectors = [complex(x - ring[0][0], y - ring[0][1]) for x, y, *_ in ring]
        return (
            abs(sum((a.conjugate() * b).imag for a, b in zip(vectors, vectors[1:]))) / 2
        )

    return sum(
        ring_area(exterior) - sum(map(ring_area, holes))
        for exterior, *holes in filter(None, polygons)
    )


def pairwise_distances(points: list[dict]) -> np.ndarray:
    """Return the matrix of great-circle (haversine) distances in metres."""
    lat, lon = (
        np.array([point[name] for point in points], float)
        for name in ("latitude", "longitude")
    )
    hav_dlat, hav_dlon = (
        np.sin(np.radians(degrees[:, None] - degrees) / 2) ** 2
        for degrees in (lat, lon)
    )
    cos_lat = np.where(np.abs(lat) == 90, 0, np.cos(np.radians(lat)))
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(np.minimum(hav_dlat + np.outer(cos_lat, cos_lat) * hav_dlon, 1))
        )
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = parent[a] = parent[b] = low
    return {node: find_root(node) for node in parent}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
