"""Metro-area jobs: area dimensions and intra-metro views of the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geoids import county_of
from mobiflow.operators import metro
from mobiflow.plans import flows as flow_jobs
from mobiflow.sources import tables


def _dims(spark: SparkSession, data_dir: str):
    return (
        tables.cbsa_crosswalk(spark, data_dir),
        tables.metro_population(spark, data_dir),
        tables.metro_shapes(spark, data_dir),
    )


def msa_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 population of each area, state parts added."""
    return metro.area_population(tables.metro_population(spark, data_dir))


def msa_eligible_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct metro counties outside Alaska, Hawaii and Puerto Rico."""
    return metro.eligible_counties(tables.cbsa_crosswalk(spark, data_dir))


def msa_top_n(spark: SparkSession, data_dir: str, n: int = metro.TOP_N) -> DataFrame:
    """The most populous areas having eligible counties and a boundary."""
    crosswalk, population, shapes = _dims(spark, data_dir)
    candidates = metro.candidate_areas(metro.area_population(population), crosswalk, shapes)
    return metro.top_areas(candidates, n).select("msa", "pop", "rank")


def msa_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes lost between population, crosswalk and boundaries."""
    crosswalk, population, shapes = _dims(spark, data_dir)
    return metro.unmatched_areas(metro.area_population(population), crosswalk, shapes)


def msa_county_lookup(spark: SparkSession, data_dir: str, n: int = metro.TOP_N) -> DataFrame:
    """County to area lookup for the top areas."""
    crosswalk = tables.cbsa_crosswalk(spark, data_dir)
    return metro.county_lookup(crosswalk, msa_top_n(spark, data_dir, n))


def crosswalk_county_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties listed under several areas, with the area kept."""
    return metro.county_conflicts(tables.cbsa_crosswalk(spark, data_dir))


def msa_population_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each area's population between the vintages."""
    out = metro.population_change(tables.metro_population(spark, data_dir))
    return out.select("msa", "name", "pop_2020", "pop_2023", "change")


INTRA_COLUMNS = ("month", "origin_cbg", "category", "poi_cbg", "visitor_count", "msa", "id")


def od_intra_msa(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = flow_jobs.HOME_MONTHS
) -> DataFrame:
    """Home flows of ``months`` within one of the top areas."""
    flows = flow_jobs.od_monthly_home(spark, data_dir, months)
    lookup = msa_county_lookup(spark, data_dir)
    return metro.same_area_flows(flows, lookup).select(*INTRA_COLUMNS)


def od_intra_msa_daytime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime flows within one of the top areas."""
    flows = flow_jobs.od_monthly_daytime(spark, data_dir)
    lookup = msa_county_lookup(spark, data_dir)
    return metro.same_area_flows(flows, lookup).select(*INTRA_COLUMNS)


def msa_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, rows and visitors per month of the intra-area home flows."""
    return metro.coverage(od_intra_msa(spark, data_dir))


def msa_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category split of resident visits within each top area."""
    return metro.category_mix(od_intra_msa(spark, data_dir))


def intra_msa_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of residents' visits that stay inside their top area."""
    flows = flow_jobs.od_monthly_home(spark, data_dir)
    return metro.stay_share(flows, msa_county_lookup(spark, data_dir))


def msa_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home flows rolled up to origin and destination areas by category."""
    flows = flow_jobs.od_monthly_home(spark, data_dir)
    lookup = metro.all_area_lookup(tables.cbsa_crosswalk(spark, data_dir))
    tagged = metro.tag_ends(flows, lookup, "inner")
    return tagged.groupBy("month", "origin_msa", "dest_msa", "category").agg(
        F.sum("visitor_count").alias("visitor_count"), F.count("*").alias("n_flows")
    )


def county_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home flows rolled up to origin and destination counties by category."""
    flows = flow_jobs.od_monthly_home(spark, data_dir)
    return flows.groupBy(
        "month",
        county_of("origin_cbg").alias("origin_county"),
        county_of("poi_cbg").alias("dest_county"),
        "category",
    ).agg(F.sum("visitor_count").alias("visitor_count"))
