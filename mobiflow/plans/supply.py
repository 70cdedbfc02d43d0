"""Place-supply jobs: listings located in block groups and counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geometry import area_centroid, geometry_problem
from mobiflow.functions.geoids import county_of
from mobiflow.functions.taxonomy import CATEGORIES, DEFAULT_TAXONOMY, LEGACY_TAXONOMY, categories_of
from mobiflow.operators import supply
from mobiflow.operators.joins import sized_broadcast
from mobiflow.operators.spatial import points_in_polygons
from mobiflow.plans import metro as metro_jobs
from mobiflow.sources import tables

WIDE_COLUMNS = ("GEOID", *CATEGORIES)


def places_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place listing, codes as text and coordinates as doubles."""
    places = tables.poi_places(spark, data_dir)
    return places.select(
        "source_file",
        "line_no",
        "placekey",
        F.col("naics_code").cast("string").alias("naics_code"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def poi_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with their category and point, ready for the spatial join."""
    return supply.categorized_places(tables.poi_places(spark, data_dir))


def poi_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with coordinates paired with each block group covering it."""
    points = tables.poi_places(spark, data_dir).select(
        "source_file", "line_no", "placekey", F.col("longitude").alias("x"), F.col("latitude").alias("y")
    )
    pairs = points_in_polygons(points, tables.block_group_shapes(spark, data_dir))
    return pairs.select("source_file", "line_no", "placekey", "GEOID")


def _located(spark: SparkSession, data_dir: str, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    return supply.located_places(
        tables.poi_places(spark, data_dir), tables.block_group_shapes(spark, data_dir), taxonomy
    )


def poi_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per block group and category, long form."""
    return supply.long_counts(_located(spark, data_dir))


def poi_totals(spark: SparkSession, data_dir: str, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Listings of each category in each block group, all places files.

    There is one column for each category of ``taxonomy``.
    """
    return supply.wide_counts(_located(spark, data_dir, taxonomy), ["GEOID"], categories_of(taxonomy))


def poi_totals_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block group counts under the legacy taxonomy (prefix 449 lost)."""
    return poi_totals(spark, data_dir, LEGACY_TAXONOMY)


def poi_counts_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file block group counts, the five category columns always present."""
    out = supply.wide_counts(_located(spark, data_dir), ["source_file", "GEOID"])
    return out.select("source_file", *WIDE_COLUMNS)


def poi_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorized listings that no block group covers."""
    categorized = supply.categorized_places(tables.poi_places(spark, data_dir))
    return supply.unmatched_places(categorized, _located(spark, data_dir))


def poi_relisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places listed more than once."""
    return supply.relisted_places(tables.poi_places(spark, data_dir))


def block_groups_without_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block groups with a geometry and no counted place."""
    shapes = tables.block_group_shapes(spark, data_dir).where(F.col("geometry").isNotNull())
    counted = poi_totals(spark, data_dir).select(F.col("GEOID").alias("geoid"))
    return shapes.join(counted, "geoid", "left_anti").select(F.col("geoid").alias("GEOID"), "aland")


def block_group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area centroid and area of each block group, in degrees."""
    shapes = tables.block_group_shapes(spark, data_dir).where(F.col("geometry").isNotNull())
    c = area_centroid(F.col("geometry"))
    return shapes.select(F.col("geoid").alias("GEOID"), c["x"].alias("x"), c["y"].alias("y"), c["area"].alias("area"))


def block_group_geometry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block groups failing a geometry check, with the first problem."""
    shapes = tables.block_group_shapes(spark, data_dir)
    return shapes.select(F.col("geoid").alias("GEOID"), geometry_problem(F.col("geometry")).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def msa_place_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of each category in each top metro area, per 100,000 residents."""
    counts = poi_category_counts(spark, data_dir).withColumn("countyfips", county_of("GEOID"))
    lookup = sized_broadcast(metro_jobs.msa_county_lookup(spark, data_dir))
    joined = counts.join(lookup, "countyfips", "inner")
    return joined.groupBy("msa", "category").agg(
        F.sum("n").alias("places"), F.first("pop").alias("pop")
    ).select("msa", "category", "places", (F.col("places") * 100000.0 / F.col("pop")).alias("per_100k"))
