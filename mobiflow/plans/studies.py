"""Tables that travel and retail studies start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geoids import county_of, normalize_cbg
from mobiflow.functions.geometry import great_circle_km
from mobiflow.functions.taxonomy import CATEGORIES, SERVICES, categories_of, category_of
from mobiflow.operators import access, analytics, metro, supply
from mobiflow.operators.joins import sized_broadcast
from mobiflow.plans import flows as flow_jobs
from mobiflow.plans import metro as metro_jobs
from mobiflow.plans import supply as supply_jobs
from mobiflow.session import scratch_path
from mobiflow.sources import patterns as pat
from mobiflow.sources import sinks, tables

FIRST_HALF_2019 = ("2019-01", "2019-02", "2019-03", "2019-04", "2019-05", "2019-06")

TRAVEL_COLUMNS = ("month", "origin_cbg", "category", "poi_cbg", "visitor_count", "msa", "msa_pop", "places", "km")


def trade_areas(spark: SparkSession, data_dir: str, percent: int = 70) -> DataFrame:
    """The fewest home block groups that send ``percent`` of a destination's visitors."""
    return analytics.trade_areas(flow_jobs.od_monthly_home(spark, data_dir), percent)


def same_place_growth(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = FIRST_HALF_2019
) -> DataFrame:
    """Change of visits at places reported in two successive months, by county and category."""
    rows = pat.scan_patterns(
        tables.foot_patterns(spark, data_dir), months, extra=("placekey", "raw_visit_counts"), dedupe=False
    )
    visits = rows.select(
        "source_file",
        "line_no",
        "month",
        "placekey",
        category_of("naics_code").alias("category"),
        county_of(normalize_cbg("poi_cbg")).alias("county"),
        F.col("raw_visit_counts").alias("visits"),
    ).dropna(subset=["category", "county", "visits"])
    return analytics.same_place_growth(visits.dropDuplicates(["source_file", "line_no"]), months)


def service_access(
    spark: SparkSession, data_dir: str, taxonomy: dict[str, tuple[str, ...]] = SERVICES, radius_km: float = 25.0
) -> DataFrame:
    """Distance from each block group to the nearest service of each kind, and the services near it.

    ``taxonomy`` names the kinds of service and their industry prefixes.  The
    column ``places_25km`` is named for the radius.
    """
    centroids = supply_jobs.block_group_centroids(spark, data_dir).where("x is not null and y is not null")
    places = supply.categorized_places(tables.poi_places(spark, data_dir), taxonomy)
    places = places.where(F.col("x").between(-180, 180) & F.col("y").between(-90, 90))
    out = access.nearest_places(centroids, places, categories_of(taxonomy), radius_km)
    return out.withColumnRenamed("places_near", f"places_{radius_km:g}km")


def metro_travel(spark: SparkSession, data_dir: str, months: tuple[str, ...] = FIRST_HALF_2019) -> DataFrame:
    """Flows within large metros with their distance, the places at the end, and metro population."""
    lookup = metro_jobs.msa_county_lookup(spark, data_dir)
    flows = metro.same_area_flows(flow_jobs.od_monthly_home(spark, data_dir, months), lookup)
    areas = lookup.select("msa", F.col("pop").alias("msa_pop")).distinct()
    places = supply_jobs.poi_category_counts(spark, data_dir).select(F.col("GEOID").alias("poi_cbg"), "category", "n")
    points = sized_broadcast(supply_jobs.block_group_centroids(spark, data_dir).select("GEOID", "x", "y"))
    home = points.select(F.col("GEOID").alias("origin_cbg"), F.col("x").alias("ox"), F.col("y").alias("oy"))
    end = points.select(F.col("GEOID").alias("poi_cbg"), F.col("x").alias("px"), F.col("y").alias("py"))
    apart = great_circle_km(F.col("ox"), F.col("oy"), F.col("px"), F.col("py"))
    same = (F.col("origin_cbg") == F.col("poi_cbg")) & F.col("ox").isNotNull()
    return (
        flows.join(sized_broadcast(areas), "msa")
        .join(sized_broadcast(places), ["poi_cbg", "category"], "left")
        .join(home, "origin_cbg", "left")
        .join(end, "poi_cbg", "left")
        .withColumn("places", F.coalesce("n", F.lit(0)).cast("bigint"))
        .withColumn("km", F.when(same, 0.0).otherwise(apart))
        .select(*TRAVEL_COLUMNS)
    )


def metro_travel_table(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = FIRST_HALF_2019, out_path: str | None = None
) -> DataFrame:
    """Write ``metro_travel`` as a table partitioned by month and read it back."""
    path = out_path or scratch_path(spark, "metro-travel")
    sinks.write_by_month(metro_travel(spark, data_dir, months), path, months=months)
    return sinks.read_by_month(spark, path).select(*TRAVEL_COLUMNS)


def travel_beyond_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far residents travel for each kind of place, against the nearest supply.

    ``nearest_km`` is the distance to the nearest block group that has such a
    place, and ``share_beyond`` the share of visitors who go farther than that.
    """
    points = supply_jobs.block_group_centroids(spark, data_dir).where("x is not null and y is not null").select("GEOID", "x", "y")
    stocked = supply_jobs.poi_category_counts(spark, data_dir).join(points, "GEOID").select("category", "x", "y")
    nearest = access.nearest_places(points, stocked, list(CATEGORIES), 25.0).select(
        F.col("GEOID").alias("origin_cbg"), "category", "nearest_km"
    )
    home = points.toDF("origin_cbg", "ox", "oy")
    end = points.toDF("poi_cbg", "px", "py")
    apart = great_circle_km(F.col("ox"), F.col("oy"), F.col("px"), F.col("py"))
    same = (F.col("origin_cbg") == F.col("poi_cbg")) | (apart < access.SAME_POINT_KM)
    flows = flow_jobs.od_monthly_home(spark, data_dir).where("visitor_count > 0").join(home, "origin_cbg").join(end, "poi_cbg")
    flows = flows.withColumn("km", F.when(same, 0.0).otherwise(apart)).join(nearest, ["origin_cbg", "category"])
    visitors = F.sum("visitor_count")
    beyond = F.sum(F.when(F.col("km") > F.col("nearest_km") + access.SAME_POINT_KM, F.col("visitor_count")).otherwise(0))
    return flows.groupBy("month", "origin_cbg", "category", "nearest_km").agg(
        visitors.alias("visitors"),
        (F.sum(F.col("visitor_count") * F.col("km")) / visitors).alias("mean_km"),
        F.when(F.col("nearest_km").isNotNull(), beyond / visitors).alias("share_beyond"),
    ).select("month", "origin_cbg", "category", "visitors", "mean_km", "nearest_km", "share_beyond")
