"""Place supply: listings per block group and category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.functions.taxonomy import CATEGORIES, DEFAULT_TAXONOMY, category_of
from mobiflow.operators.spatial import points_in_polygons


def categorized_places(places: DataFrame, taxonomy: dict = DEFAULT_TAXONOMY) -> DataFrame:
    """Listings with a mapped category and their point; null coordinates kept."""
    return places.select(
        "source_file",
        "line_no",
        "placekey",
        category_of("naics_code", taxonomy).alias("category"),
        F.col("longitude").alias("x"),
        F.col("latitude").alias("y"),
    ).where(F.col("category").isNotNull())


def located_places(
    places: DataFrame,
    shapes: DataFrame,
    taxonomy: dict = DEFAULT_TAXONOMY,
    cell_size: float | None = None,
) -> DataFrame:
    """Categorized listings joined to every block group covering them."""
    return points_in_polygons(categorized_places(places, taxonomy), shapes, "x", "y", cell_size)


def wide_counts(located: DataFrame, keys: list[str], categories: Iterable[str] = CATEGORIES) -> DataFrame:
    """One row per key with a count column per category (0 when none).

    A single aggregation with one conditional count per category: the columns
    always exist, whatever the data holds.
    """
    counts = [F.count_if(F.col("category") == c).alias(c) for c in categories]
    return located.groupBy(*keys).agg(*counts)


def long_counts(located: DataFrame) -> DataFrame:
    """One row per block group and category with its number of listings."""
    return located.groupBy("GEOID", "category").agg(F.count("*").alias("n"))


def unmatched_places(categorized: DataFrame, located: DataFrame) -> DataFrame:
    """Categorized listings no block group covers, with the reason."""
    matched = located.select("source_file", "line_no").distinct()
    missing = categorized.join(matched, ["source_file", "line_no"], "left_anti")
    reason = F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("no_coordinates")).otherwise(
        F.lit("outside")
    )
    return missing.select("source_file", "line_no", "placekey", "category", reason.alias("reason"))


def relisted_places(places: DataFrame) -> DataFrame:
    """Place ids listed more than once, with listings and distinct files."""
    return (
        places.groupBy("placekey")
        .agg(F.count("*").alias("listings"), F.count_distinct("source_file").alias("files"))
        .where(F.col("listings") > 1)
    )


def sum_partial_counts(partials: DataFrame) -> DataFrame:
    """Add per-file count tables whose category columns differ.

    Missing columns and gaps count as 0 and counts written as doubles are
    made whole again; ``GEOID`` stays text.
    """
    sums = []
    for c in CATEGORIES:
        value = F.col(c).try_cast("double") if c in partials.columns else F.lit(0.0)
        sums.append(F.coalesce(F.sum(value), F.lit(0.0)).cast("bigint").alias(c))
    return partials.groupBy(F.col("GEOID").cast("string").alias("GEOID")).agg(*sums)
