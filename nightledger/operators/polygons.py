"""Planar geometry on ``polygons`` columns: arrays nested as polygon, ring, vertex and [x, y].

A polygon's first ring is its exterior and the rest are holes. Rings may use either winding order and need not be closed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from nightledger.functions.literals import array_literal
from nightledger.functions.numbers import is_finite
from nightledger.operators.joins import salted_lookup_join
from nightledger.storage.scratch import materialize_with_metrics

# Width-to-height ratio of grid cells. Short cells each hold only a few of their ring's edges.
_ROWS_PER_WIDTH = 64


def _ring_edges(ring: Column) -> Column:
    def build_edge(start: Column, end: Column) -> Column:
        endpoints = {
            "x1": get(start, 0),
            "y1": get(start, 1),
            "x2": get(end, 0),
            "y2": get(end, 1),
        }
        return struct(*(value.alias(name) for name, value in endpoints.items()))

    return zip_with(
        ring, concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1)), build_edge
    )


def _array_sum(values: Column) -> Column:
    return aggregate(
        values, lit(0.0), lambda total, value: total + coalesce(value, lit(0.0))
    )


def area(polygons: Column) -> Column:
    """Return the total area excluding holes, in squared coordinate units."""

    def signed_ring_area(ring: Column, ring_index: Column) -> Column:
        # Measure from the first vertex to avoid catastrophic cancellation with large coordinates.
        origin = get(get(ring, 0), 0)
        trapezoids = transform(
            _ring_edges(ring),
            lambda e: (e.x1 - origin + (e.x2 - origin)) * (e.y2 - e.y1) / 2,
        )
        return F.abs(_array_sum(trapezoids)) * when(ring_index == 0, 1).otherwise(-1)

    return _array_sum(
        transform(
            polygons, lambda rings: _array_sum(transform(rings, signed_ring_area))
        )
    )


def axis_values(vertices: Column, axis: int) -> Column:
    return transform(vertices, lambda vertex: get(vertex, axis))


def points_in_shapes(
    points: DataFrame,
    id_col: str,
    x_col: str,
    y_col: str,
    shapes: DataFrame,
    shape_keys: Sequence[str],
) -> DataFrame:
    """Join each point to the keys of every shape that contains it (point-in-polygon join).

    Each ring is indexed in a grid whose cell width is its extent rounded up to a power of two. Each cell stores the
    edges that intersect its row. Points look up their cell at every grid resolution and are tested by ray casting.
    """
    ring_keys = [*shape_keys, "polygon_no", "ring_no"]
    cells, metrics = materialize_with_metrics(
        _ring_cells(shapes, shape_keys), widths=collect_set("cell_width")
    )
    px, py = col(x_col), col(y_col)
    probes = (
        points.filter(is_finite(x_col) & is_finite(y_col))
        .withColumn("cell_width", explode(array_literal(metrics["widths"], "double")))
        .withColumns({"cell_x": _grid_column(px), "cell_y": _grid_row(py)})
    )

    def intersects_ray(e: Column) -> Column:
        return ((e.y1 > py) != (e.y2 > py)) & (
            px < e.x1 + try_divide((e.x2 - e.x1) * (py - e.y1), e.y2 - e.y1)
        )

    candidates = salted_lookup_join(
        probes, cells, ["cell_width", "cell_x", "cell_y"], [id_col], "inner"
    )
    in_rings = candidates.filter(
        size(F.filter("edges", intersects_ray)) % 2 == 1
    ).select(*points.columns, *ring_keys)
    # A point is inside a polygon if only the exterior ring contains it. Both aggregations reuse the same shuffle.
    per_polygon = in_rings.repartition(id_col).groupBy(
        *points.columns, *shape_keys, "polygon_no"
    )
    in_polygons = per_polygon.agg(F.max("ring_no").alias("ring_no")).filter(
        col("ring_no") == 0
    )
    return in_polygons.select(*points.columns, *shape_keys).distinct()


def _grid_column(x: Column) -> Column:
    return floor(x / col("cell_width"))


def _grid_row(y: Column) -> Column:
    return floor(y / col("cell_width") * _ROWS_PER_WIDTH)


def _ring_cells(shapes: DataFrame, shape_keys: Sequence[str]) -> DataFrame:
    rings = shapes.select(
        *shape_keys, posexplode_outer("polygons").alias("polygon_no", "rings")
    )
    rings = rings.select(
        *shape_keys, "polygon_no", posexplode("rings").alias("ring_no", "ring")
    )
    xs = axis_values(col("ring"), 0)
    ys = axis_values(col("ring"), 1)
    rings_with_bbox = rings.withColumns(
        {
            "west": array_min(xs),
            "east": array_max(xs),
            "south": array_min(ys),
            "north": array_max(ys),
        }
    )
    extent = greatest(col("east") - col("west"), col("north") - col("south"))

    def intersects_grid_row(e: Column) -> Column:
        return col("cell_y").between(
            _grid_row(least(e.y1, e.y2)), _grid_row(greatest(e.y1, e.y2))
        )

    return (
        rings_with_bbox.filter((extent > 0) & is_finite(extent))
        .withColumns(
            {
                "cell_width": F.pow(2, ceil(log2(extent))),
                "edges": _ring_edges(col("ring")),
            }
        )
        .withColumn(
            "cell_y",
            explode(sequence(_grid_row(col("south")), _grid_row(col("north")))),
        )
        .withColumn("edges", F.filter("edges", intersects_grid_row))
        .withColumn(
            "cell_x",
            explode(sequence(_grid_column(col("west")), _grid_column(col("east")))),
        )
        .select(
            *shape_keys,
            "polygon_no",
            "ring_no",
            "cell_width",
            "cell_x",
            "cell_y",
            "edges"
        )
    )
