"""Metropolitan areas: population, eligible counties, top areas and lookups.

The dimension work (crosswalk, population, boundary ids) is small and is
done once; the resulting county lookup is broadcast into the flow joins so
the flows themselves are never shuffled to be tagged with an area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.functions.geoids import county_fips, county_of
from mobiflow.operators.joins import sized_broadcast

# Crosswalk label of a metropolitan (not micropolitan) area, matched exactly.
METRO_LABEL = "Metropolitan Statistical Area"

# State codes left out of the metro analysis: Alaska, Hawaii, Puerto Rico.
EXCLUDED_STATES = (2, 15, 72)

POPULATION_VINTAGE = 2020
TOP_N = 100


def crosswalk_counties(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows with a state code, with their five-digit county code."""
    return crosswalk.where(F.col("fipsstatecode").isNotNull()).withColumn(
        "countyfips", county_fips("fipsstatecode", "fipscountycode")
    )


def eligible_county_rows(crosswalk: DataFrame) -> DataFrame:
    """Metro counties outside the excluded states: cbsacode, countyfips, sheet_row."""
    rows = crosswalk_counties(crosswalk).where(
        (F.col("metropolitanmicropolitanstatis") == METRO_LABEL)
        & ~F.col("fipsstatecode").isin(*EXCLUDED_STATES)
    )
    return rows.select("cbsacode", "countyfips", "sheet_row")


def eligible_counties(crosswalk: DataFrame) -> DataFrame:
    """Distinct (cbsacode, countyfips) of eligible metro counties."""
    return eligible_county_rows(crosswalk).select("cbsacode", "countyfips").distinct()


def area_population(population: DataFrame, vintage: int = POPULATION_VINTAGE) -> DataFrame:
    """Population of each area, adding up its state parts."""
    return (
        population.where(F.col("vintage") == vintage)
        .groupBy("msa")
        .agg(F.sum("pop").alias("pop"))
    )


def population_change(population: DataFrame) -> DataFrame:
    """2020 and 2023 totals of each area and their difference."""
    return (
        population.groupBy("msa")
        .agg(
            F.max(F.when(F.col("vintage") == 2020, F.col("geo_name"))).alias("name"),
            F.sum(F.when(F.col("vintage") == 2020, F.col("pop"))).alias("pop_2020"),
            F.sum(F.when(F.col("vintage") == 2023, F.col("pop"))).alias("pop_2023"),
        )
        .withColumn("change", F.col("pop_2023") - F.col("pop_2020"))
    )


def candidate_areas(pop_by_area: DataFrame, crosswalk: DataFrame, metro_shapes: DataFrame) -> DataFrame:
    """Areas with at least one eligible county and a boundary."""
    counties = eligible_counties(crosswalk).select(F.col("cbsacode").alias("msa"))
    shapes = metro_shapes.select(F.col("geoid").alias("msa"))
    return pop_by_area.join(counties, "msa", "left_semi").join(shapes, "msa", "left_semi")


def top_areas(candidates: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most populous candidates, ties by smaller code; with rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so
    only ``n`` rows per partition move; ranking then sees at most ``n`` rows.
    """
    order = [F.col("pop").desc(), F.col("msa").asc()]
    top = candidates.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def county_lookup(crosswalk: DataFrame, top: DataFrame) -> DataFrame:
    """County to area for the top areas; a repeated county keeps its last row."""
    rows = eligible_county_rows(crosswalk).join(
        top.select(F.col("msa").alias("cbsacode"), "pop"), "cbsacode"
    )
    return rows.groupBy("countyfips").agg(
        F.max_by(F.struct(F.col("cbsacode").alias("msa"), "pop"), "sheet_row").alias("area")
    ).select("countyfips", "area.msa", "area.pop")


def all_area_lookup(crosswalk: DataFrame) -> DataFrame:
    """County to area over every eligible metro; the last sheet row wins."""
    return (
        eligible_county_rows(crosswalk)
        .groupBy("countyfips")
        .agg(F.max_by("cbsacode", "sheet_row").alias("msa"))
    )


def county_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Counties under two or more areas, with the area a lookup keeps."""
    return (
        crosswalk_counties(crosswalk)
        .groupBy("countyfips")
        .agg(
            F.count_distinct("cbsacode").alias("n_areas"),
            F.max_by("cbsacode", "sheet_row").alias("kept_cbsacode"),
        )
        .where(F.col("n_areas") >= 2)
    )


def unmatched_areas(pop_by_area: DataFrame, crosswalk: DataFrame, metro_shapes: DataFrame) -> DataFrame:
    """Areas with a population that lack eligible counties or a boundary."""
    counties = eligible_counties(crosswalk).select(F.col("cbsacode").alias("msa")).distinct()
    shapes = metro_shapes.select(F.col("geoid").alias("msa")).distinct()
    flagged = (
        pop_by_area.join(counties.withColumn("in_crosswalk", F.lit(True)), "msa", "left")
        .join(shapes.withColumn("has_boundary", F.lit(True)), "msa", "left")
        .select(
            "msa",
            "pop",
            F.coalesce("in_crosswalk", F.lit(False)).alias("in_crosswalk"),
            F.coalesce("has_boundary", F.lit(False)).alias("has_boundary"),
        )
    )
    return flagged.where(~(F.col("in_crosswalk") & F.col("has_boundary")))


def tag_ends(flows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the area of each flow end through a broadcast county lookup.

    Both ends join the same broadcast table, so it is built and shipped
    once.  Adds ``origin_msa`` and ``dest_msa``.  With ``how='inner'`` flows with an
    unmapped end are dropped; with ``'left'`` they keep a null area.
    """
    small = sized_broadcast(lookup.select("countyfips", "msa"))
    dest, orig = small.alias("_d"), small.alias("_o")
    tagged = (
        flows.withColumn("_dest_county", county_of("poi_cbg"))
        .withColumn("_origin_county", county_of("origin_cbg"))
        .join(dest, F.col("_dest_county") == F.col("_d.countyfips"), how)
        .join(orig, F.col("_origin_county") == F.col("_o.countyfips"), how)
    )
    return tagged.select(
        *[F.col(c) for c in flows.columns],
        F.col("_d.msa").alias("dest_msa"),
        F.col("_o.msa").alias("origin_msa"),
    )


def same_area_flows(flows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Flows whose two ends lie in the same area; unmapped ends never match."""
    tagged = tag_ends(flows, lookup, "inner")
    return tagged.where(F.col("origin_msa") == F.col("dest_msa")).withColumn("msa", F.col("origin_msa"))


def coverage(intra: DataFrame) -> DataFrame:
    """Areas, rows and visitors per month of intra-area flows."""
    return intra.groupBy("month").agg(
        F.count_distinct("msa").alias("n_msa"),
        F.count("*").alias("n_rows"),
        F.sum("visitor_count").alias("visitors"),
    )


def category_mix(intra: DataFrame) -> DataFrame:
    """Visitors by category within each area and month, with shares."""
    per = intra.groupBy("month", "msa", "category").agg(F.sum("visitor_count").alias("visitors"))
    total = F.sum("visitors").over(Window.partitionBy("month", "msa"))
    return per.withColumn("share", F.try_divide(F.col("visitors").cast("double"), total))


def stay_share(flows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per area and month, the share of residents' visits that stay inside."""
    tagged = tag_ends(flows, lookup, "left").where(F.col("origin_msa").isNotNull())
    inside = F.when(F.col("dest_msa") == F.col("origin_msa"), F.col("visitor_count")).otherwise(0)
    return (
        tagged.groupBy("month", F.col("origin_msa").alias("msa"))
        .agg(F.sum("visitor_count").alias("outbound"), F.sum(inside).alias("inside"))
        .withColumn("share", F.try_divide(F.col("inside").cast("double"), F.col("outbound")))
    )
