"""Access to services: the nearest place of each kind and how many are near.

Points are put into cubes of space rather than cells of longitude and latitude,
so distances need no care at the date line or the poles.  The cubes form a
pyramid: each level splits a cube into smaller ones, and a cube knows how many
places it holds and how far they reach.

A home first meets the large cubes around it.  One that lies wholly inside the
radius is added by its count, one wholly outside is dropped, and only one that
the radius cuts, or that may hold the nearest place, is split further.  So in a
dense city a home is compared with the places near the edge of its circle, not
with all places in it.  Homes without a place that near look again with larger
cubes.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.geometry import EARTH_RADIUS_KM, great_circle_km

# Distances in kilometres below which two points count as one.
SAME_POINT_KM = 0.001

# How much larger the cubes are when a search is repeated.
GROWTH = 4

# Levels of the pyramid; the cubes of each have a quarter of the side above.
LEVELS = 3
BITS = 2

# Room for rounding when the distance to a cube is compared with a limit, in kilometres.
MARGIN_KM = 1e-5

AXES = ("a", "b", "c")


def _axes(x: str, y: str) -> list[Column]:
    """A longitude and latitude as a point in space, in kilometres from the earth's centre."""
    lon, lat = F.radians(x), F.radians(y)
    return [EARTH_RADIUS_KM * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _chord(km: float) -> float:
    """Straight distance between two points whose distance on the ground is ``km``."""
    return 2 * EARTH_RADIUS_KM * sin(min(km / (2 * EARTH_RADIUS_KM), pi / 2))


def _level(spots: DataFrame, level: int) -> DataFrame:
    """Cubes of a level with their listings and extent; level 0 has the largest cubes."""
    shift = BITS * (LEVELS - 1 - level)
    cube = [F.shiftright(f"cube_{axis}", shift).alias(f"cell_{axis}") for axis in AXES]
    extent = [part for axis in AXES for part in (F.min(axis).alias(f"low_{axis}"), F.max(axis).alias(f"high_{axis}"))]
    return spots.groupBy("category", *cube).agg(F.sum("listings").alias("listings"), *extent)


def _shuffled(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join by a shuffle of both sides.

    Spark guesses the size of a side from its files and cannot see how many rows
    the search makes of them, so left alone it would send millions to every
    executor by way of the driver.
    """
    return left.join(right.hint("merge"), on)


def _bounds() -> tuple[Column, Column]:
    """Least and greatest straight distance from a home to the places of a cube."""
    least, most = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        below, above = F.col(f"low_{axis}") - F.col(f"home_{axis}"), F.col(f"home_{axis}") - F.col(f"high_{axis}")
        least += F.pow(F.greatest(F.lit(0.0), below, above), 2)
        most += F.pow(F.greatest(F.abs(below), F.abs(above)), 2)
    return F.sqrt(least), F.sqrt(most)


def candidate_places(homes: DataFrame, spots: DataFrame, reach: float, radius_km: float | None) -> tuple[DataFrame, DataFrame]:
    """Places to compare with each home, and the listings of cubes inside the radius.

    The places include the nearest one at most ``reach`` km away, and all that
    lie in cubes cut by the radius; ``counted`` marks those whose cube is among
    the listings already, and ``near`` has the home's listings in such cubes.
    Without a radius nothing is counted.

    The cube that may hold the nearest place is always kept, so every home has a
    row that carries its listings on.  The search is thus one chain of joins, and
    its plan stays small enough for the driver.
    """
    side = reach / GROWTH
    fine = side / (1 << BITS * (LEVELS - 1))
    spots = spots.withColumns(dict(zip(AXES, _axes("place_x", "place_y"), strict=True)))
    spots = spots.withColumns({f"cube_{axis}": F.floor(F.col(axis) / fine) for axis in AXES})
    found = homes.withColumns(dict(zip([f"home_{axis}" for axis in AXES], _axes("x", "y"), strict=True)))
    found = found.withColumn("counted", F.lit(radius_km is None)).withColumn("near", F.lit(0).cast("bigint"))

    # Large cubes at most ``reach`` away lie in blocks of them that touch the home's own block.
    # Homes meet the blocks in use around them first, so none is repeated for an empty one.
    blocks = _level(spots, 0).withColumns({f"block_{axis}": F.shiftright(f"cell_{axis}", BITS) for axis in AXES})
    around = blocks.select("category", *(f"block_{axis}" for axis in AXES)).distinct()
    for axis in AXES:
        found = found.withColumn(f"own_{axis}", F.floor(F.col(f"home_{axis}") / (side * (1 << BITS))))
        around = around.withColumn(f"own_{axis}", F.explode(F.sequence(F.col(f"block_{axis}") - 1, F.col(f"block_{axis}") + 1)))
    found = _shuffled(found, around, ["category", *(f"own_{axis}" for axis in AXES)])
    found = _shuffled(found, blocks, ["category", *(f"block_{axis}" for axis in AXES)])

    home = ["GEOID", "category", "x", "y", *(f"home_{axis}" for axis in AXES)]
    cell = [f"cell_{axis}" for axis in AXES]
    same_home = Window.partitionBy("GEOID", "category")
    for level in range(LEVELS):
        least, most = _bounds()
        found = found.withColumns({"least": least, "most": most}).where(F.col("least") <= _chord(reach) + MARGIN_KM)
        nearest_by = F.min("most").over(same_home) + MARGIN_KM
        found = found.withColumn("may_be_nearest", F.col("least") <= nearest_by)
        if radius_km is not None:
            whole = ~F.col("counted") & (F.col("most") <= _chord(radius_km) - MARGIN_KM)
            found = found.withColumn("near", F.col("near") + F.sum(F.when(whole, F.col("listings")).otherwise(0)).over(same_home))
            found = found.withColumn("counted", F.col("counted") | whole | (F.col("least") > _chord(radius_km) + MARGIN_KM))
        found = found.where(F.col("may_be_nearest") | ~F.col("counted")).select(*home, *cell, "counted", "near")
        if level + 1 < LEVELS:
            smaller = _level(spots, level + 1).withColumns({f"parent_{axis}": F.shiftright(f"cell_{axis}", BITS) for axis in AXES})
            found = found.withColumnsRenamed({f"cell_{axis}": f"parent_{axis}" for axis in AXES})
            found = _shuffled(found, smaller, ["category", *(f"parent_{axis}" for axis in AXES)])
    places = spots.select("category", "place_x", "place_y", "listings", *(F.col(f"cube_{axis}").alias(f"cell_{axis}") for axis in AXES))
    compared = _shuffled(found, places, ["category", *cell])
    added = compared.where("near > 0").select("GEOID", "category", "near").distinct()
    return compared, added


def _found_within(homes: DataFrame, spots: DataFrame, reach: float, radius_km: float | None) -> DataFrame:
    """Homes with a place at most ``reach`` km away: its distance and the places in the radius."""
    compared, _ = candidate_places(homes, spots, reach, radius_km)
    km = great_circle_km(F.col("x"), F.col("y"), F.col("place_x"), F.col("place_y"))
    counts = ~F.col("counted") & (km <= radius_km) if radius_km is not None else F.lit(False)
    exact = compared.where(km <= reach).select(
        "GEOID", "category", "near", km.alias("km"), F.when(counts, F.col("listings")).otherwise(0).alias("single")
    )
    return exact.groupBy("GEOID", "category").agg(F.min("km").alias("km"), (F.max("near") + F.sum("single")).alias("near"))


def nearest_places(centroids: DataFrame, places: DataFrame, categories: list[str], radius_km: float) -> DataFrame:
    """``GEOID, category, nearest_km, places_near`` for each centroid and category.

    ``centroids`` has ``GEOID, x, y`` and ``places`` has ``category, x, y`` in
    degrees.  Listings at one point are counted before the join.  The search ends
    when every home has found a place of each category that has any; a category
    without places has a null distance.
    """
    spots = (
        places.groupBy("category", F.col("x").alias("place_x"), F.col("y").alias("place_y"))
        .agg(F.count("*").alias("listings"))
        .checkpoint()
    )
    homes = centroids.select("GEOID", "x", "y", F.explode(F.array(*map(F.lit, categories))).alias("category")).checkpoint()
    stocked = spots.select("category").distinct()
    seeking = homes.join(F.broadcast(stocked), "category", "left_semi")  # as many rows as categories
    found, reach = None, float(radius_km)
    while not seeking.isEmpty():
        step = _found_within(seeking, spots, reach, radius_km if found is None else None).checkpoint()
        found = step if found is None else found.union(step)
        seeking = seeking.join(step, ["GEOID", "category"], "left_anti")
        reach *= GROWTH
    if found is None:
        found = homes.select("GEOID", "category", F.lit(None).cast("double").alias("km"), F.lit(0).alias("near")).limit(0)
    km = F.when(F.col("km") < SAME_POINT_KM, 0.0).otherwise(F.col("km"))
    return homes.join(found, ["GEOID", "category"], "left").select(
        "GEOID", "category", km.alias("nearest_km"), F.coalesce("near", F.lit(0)).cast("bigint").alias("places_near")
    )
