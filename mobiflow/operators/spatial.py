"""Point-in-polygon join of place listings to block groups.

Spark has no spatial predicate, so the join is composed:

1. each block group is prepared once: per part a bounding box and edge
   arrays (``functions.geometry.prepared_parts``);
2. it is exploded to the distinct grid cells its parts' boxes touch, in the
   grid whose cells are just larger than its largest part;
3. each point gets its cell in every grid in use and is equi-joined on it.  A
   block group lies in one grid, so a pair meets at most once and needs no
   de-duplication;
4. the exact boundary-inclusive test runs on the joined pairs.

City blocks thus meet points in small cells and rural ones in large cells, and
a point is tested against a few neighbours however dense the city is.  The
equi-join is an ordinary shuffle (or broadcast) join that adaptive execution
can re-plan: a cell holding many points is split by the skew-join rule, and a
small polygon side is broadcast once its real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.geometry import covers_point, grid_cells, point_cell, prepared_parts

# Cell sizes of the grids in degrees, from about 30 m to a large state.
CELL_SIZES = tuple(4.0**n for n in range(-6, 3))


def _fitting_size(geometry: Column) -> Column:
    """Cell size of the grid that suits a block group, from the outer rings alone."""

    def extent(part: Column) -> Column:
        sides = [F.transform(F.get(part, F.lit(0)), coordinate) for coordinate in (lambda v: v[0], lambda v: v[1])]
        return F.greatest(*[F.array_max(side) - F.array_min(side) for side in sides])

    largest = F.array_max(F.transform(geometry, extent))
    return F.coalesce(*[F.when(largest <= size, F.lit(size)) for size in CELL_SIZES], F.lit(CELL_SIZES[-1]))


def polygon_cells(
    shapes: DataFrame,
    cell_size: float | None = None,
    geoid_col: str = "geoid",
    geometry_col: str = "geometry",
) -> DataFrame:
    """One row per block group and grid cell: ``GEOID, cell_size, cx, cy, parts``.

    Each block group takes the grid that suits its extent, or ``cell_size``.
    """
    geometry = F.col(geometry_col)
    sized = shapes.where(geometry.isNotNull()).select(
        F.col(geoid_col).alias("GEOID"),
        prepared_parts(geometry).alias("parts"),
        (F.lit(float(cell_size)) if cell_size else _fitting_size(geometry)).alias("cell_size"),
    )
    return sized.select(
        "GEOID", "cell_size", "parts", F.explode(grid_cells(F.col("parts"), F.col("cell_size"))).alias("cell")
    ).select("GEOID", "cell_size", F.col("cell.cx").alias("cx"), F.col("cell.cy").alias("cy"), "parts")


def points_in_polygons(
    points: DataFrame,
    shapes: DataFrame,
    x_col: str = "x",
    y_col: str = "y",
    cell_size: float | None = None,
) -> DataFrame:
    """Inner spatial join: every point column plus the ``GEOID`` covering it.

    A point on an edge shared by several block groups matches each of them;
    points with a null coordinate or outside every block group vanish.  The
    grids in use, at most ``len(CELL_SIZES)`` numbers, are looked up first.
    """
    px, py = F.col(x_col), F.col(y_col)
    cells = polygon_cells(shapes, cell_size)
    in_use = shapes.where("geometry is not null").select(_fitting_size(F.col("geometry"))).distinct()
    sizes = [cell_size] if cell_size else [row[0] for row in in_use.collect()]
    cx, cy = point_cell(px, py, F.col("cell_size"))
    located = (
        points.where(px.isNotNull() & py.isNotNull())
        .withColumn("cell_size", F.explode(F.array(*map(F.lit, sizes)).cast("array<double>")))
        .withColumn("cx", cx)
        .withColumn("cy", cy)
    )
    pairs = located.join(cells, ["cell_size", "cx", "cy"], "inner").where(covers_point(F.col("parts"), px, py))
    return pairs.drop("cell_size", "cx", "cy", "parts")
