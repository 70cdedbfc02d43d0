"""Planar geometry as JVM-side array expressions.

Geometries are ``array<array<array<array<double>>>>``: parts, then rings
(the first ring of a part is its outer boundary, later rings are holes),
then closed vertex lists of ``[x, y]``.  Rings are turned once into edge
arrays; the point tests are higher-order functions over those arrays, so no
Python runs per point and no geometry library is needed.

The tests compare signs of cross products and never divide, so a point on a
boundary is recognised exactly when the products are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """Edges of a closed ring as ``array<struct<ax, ay, bx, by>>``."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    starts = F.slice(ring, 1, n)
    ends = F.slice(ring, 2, n)
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(
            a[0].alias("ax"), a[1].alias("ay"), b[0].alias("bx"), b[1].alias("by")
        ),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])


def on_boundary(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies on one of the edges (ends included)."""
    return F.exists(
        edges,
        lambda e: (_cross(e, px, py) == 0)
        & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])),
    )


def odd_crossings(edges: Column, px: Column, py: Column) -> Column:
    """True when a ray from the point towards +x crosses an odd number of edges.

    An edge counts when it straddles the point's height (half-open, so a
    vertex on the ray is counted once) and the point is strictly on the
    side of it that the ray leaves through.
    """
    crossing = F.filter(
        edges,
        lambda e: ((e["ay"] > py) != (e["by"] > py))
        & ((_cross(e, px, py) > 0) == (e["by"] > e["ay"]))
        & (_cross(e, px, py) != 0),
    )
    return (F.size(crossing) % 2) == 1


def prepared_parts(geometry: Column) -> Column:
    """Per part: bounding box, outer edges and hole edges."""

    def part(p: Column) -> Column:
        outer = p[0]
        xs = F.transform(outer, lambda v: v[0])
        ys = F.transform(outer, lambda v: v[1])
        holes = F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
        return F.struct(
            F.array_min(xs).alias("minx"),
            F.array_min(ys).alias("miny"),
            F.array_max(xs).alias("maxx"),
            F.array_max(ys).alias("maxy"),
            ring_edges(outer).alias("outer"),
            F.transform(holes, ring_edges).alias("holes"),
        )

    return F.transform(F.filter(geometry, lambda p: F.size(p) > 0), part)


def covers_point(parts: Column, px: Column, py: Column) -> Column:
    """True when the point is inside or on the boundary of some part.

    Inside a part means within or on its outer ring and not strictly inside
    any hole; a point on a hole's edge is covered.
    """

    def in_part(p: Column) -> Column:
        in_box = px.between(p["minx"], p["maxx"]) & py.between(p["miny"], p["maxy"])
        in_outer = on_boundary(p["outer"], px, py) | odd_crossings(p["outer"], px, py)
        in_hole = F.exists(
            p["holes"],
            lambda h: odd_crossings(h, px, py) & ~on_boundary(h, px, py),
        )
        return in_box & in_outer & ~in_hole

    return F.exists(parts, in_part)


def grid_cells(parts: Column, cell_size: Column) -> Column:
    """Distinct grid cells ``struct<cx, cy>`` touched by the parts' boxes.

    A part with an empty ring has no box and touches none.
    """
    parts = F.filter(parts, lambda p: p["minx"].isNotNull())

    def cells(p: Column) -> Column:
        xs = F.sequence(F.floor(p["minx"] / cell_size), F.floor(p["maxx"] / cell_size))
        ys = F.sequence(F.floor(p["miny"] / cell_size), F.floor(p["maxy"] / cell_size))
        return F.flatten(
            F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))
        )

    return F.array_distinct(F.flatten(F.transform(parts, cells)))


def point_cell(x: Column, y: Column, cell_size: Column) -> tuple[Column, Column]:
    """The grid cell of a point."""
    return F.floor(x / cell_size), F.floor(y / cell_size)


def _ring_stats(ring: Column) -> Column:
    """Shoelace sums of a ring: ``s`` (twice the signed area), ``mx``, ``my``."""
    zero = F.lit(0.0)
    return F.aggregate(
        ring_edges(ring),
        F.struct(zero.alias("s"), zero.alias("mx"), zero.alias("my")),
        lambda acc, e: F.struct(
            (acc["s"] + (e["ax"] * e["by"] - e["bx"] * e["ay"])).alias("s"),
            (acc["mx"] + (e["ax"] + e["bx"]) * (e["ax"] * e["by"] - e["bx"] * e["ay"])).alias("mx"),
            (acc["my"] + (e["ay"] + e["by"]) * (e["ax"] * e["by"] - e["bx"] * e["ay"])).alias("my"),
        ),
    )


def area_centroid(geometry: Column) -> Column:
    """``struct<x, y, area>``: area-weighted centroid; holes subtract."""
    rings = F.flatten(
        F.transform(
            geometry,
            lambda part: F.transform(
                part,
                lambda ring, i: F.struct(
                    F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
                    _ring_stats(ring).alias("st"),
                ),
            ),
        )
    )
    zero = F.lit(0.0)
    totals = F.aggregate(
        rings,
        F.struct(zero.alias("a"), zero.alias("mx"), zero.alias("my")),
        lambda acc, r: F.struct(
            (acc["a"] + r["sign"] * F.abs(r["st"]["s"]) / 2).alias("a"),
            (acc["mx"] + r["sign"] * F.signum(r["st"]["s"]) * r["st"]["mx"] / 6).alias("mx"),
            (acc["my"] + r["sign"] * F.signum(r["st"]["s"]) * r["st"]["my"] / 6).alias("my"),
        ),
    )
    return F.struct(
        F.try_divide(totals["mx"], totals["a"]).alias("x"),
        F.try_divide(totals["my"], totals["a"]).alias("y"),
        totals["a"].alias("area"),
    )


def geometry_problem(geometry: Column) -> Column:
    """First failed check of a geometry, or null when it is valid."""
    rings = F.flatten(geometry)
    open_ring = F.exists(
        rings, lambda r: (F.size(r) > 0) & ~r[0].eqNullSafe(F.element_at(r, -1))
    )
    short_ring = F.exists(rings, lambda r: F.size(r) < 4)
    bad_vertex = F.exists(
        F.flatten(rings),
        lambda v: v.isNull() | (F.size(v) != 2) | F.exists(v, lambda c: c.isNull()),
    )
    return (
        F.when(geometry.isNull(), F.lit("null_geometry"))
        .when(open_ring, F.lit("open_ring"))
        .when(short_ring, F.lit("short_ring"))
        .when(bad_vertex, F.lit("bad_vertex"))
    )


def geometry_from_geojson(text: Column) -> Column:
    """Nested coordinate arrays from a GeoJSON Polygon or MultiPolygon text.

    A Polygon becomes a one-part MultiPolygon, so every geometry has the
    part, ring, vertex, ``[x, y]`` nesting the joins expect.
    """
    kind = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    return F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", multi)


EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine distance in kilometres on a sphere of mean Earth radius; null if a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))
