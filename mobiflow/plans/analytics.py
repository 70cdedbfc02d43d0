"""Analytic jobs over the monthly flows and the place supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geoids import is_canadian, pad_origin
from mobiflow.operators import analytics, flows
from mobiflow.operators.frequent import frequent_items
from mobiflow.plans import flows as flow_jobs
from mobiflow.plans import supply as supply_jobs
from mobiflow.sources import tables
from mobiflow.sources.patterns import scan_patterns


def _home(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_jobs.od_monthly_home(spark, data_dir)


def destination_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visitors and distinct home origins per destination and category."""
    return analytics.destination_inflow(_home(spark, data_dir))


def origin_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visits from each home block group, total and per category."""
    return analytics.origin_outflow(_home(spark, data_dir))


def _home_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.pair_flows(tables.foot_patterns(spark, data_dir), flow_jobs.HOME_MONTHS)


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three destinations each home block group visits most, per month."""
    return analytics.top_destinations_per_origin(_home_pairs(spark, data_dir), 3)


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest destinations per month and category."""
    return analytics.top_destinations(destination_inflow(spark, data_dir), 20)


def od_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each flow from the previous month, February to May 2019."""
    out = analytics.month_over_month(_home(spark, data_dir), "2019-02", "2019-05")
    return out.select("month", "origin_cbg", "category", "poi_cbg", "previous", "current", "change")


def reciprocal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block group pairs visiting each other in the same month."""
    return analytics.reciprocal_pairs(_home_pairs(spark, data_dir))


def cbg_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors received against visits made, per block group and month."""
    return analytics.flow_balance(_home(spark, data_dir)).select(
        "month", "cbg", "inbound", "outbound", "self", "net"
    )


def flow_distance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor-weighted travel distance to each kind of place per month."""
    centroids = supply_jobs.block_group_centroids(spark, data_dir)
    return analytics.distance_by_category(_home(spark, data_dir), centroids)


def origin_radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radius of gyration of each home block group's visits per month."""
    centroids = supply_jobs.block_group_centroids(spark, data_dir)
    return analytics.radius_of_gyration(_home(spark, data_dir), centroids)


def destination_catchment_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each destination draws its visitors: spread of their home origins."""
    centroids = supply_jobs.block_group_centroids(spark, data_dir)
    pairs = _home_pairs(spark, data_dir)
    return analytics.radius_of_gyration(pairs, centroids, around="destination")


def flow_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by distance band, category and month: how travel decays with distance."""
    centroids = supply_jobs.block_group_centroids(spark, data_dir)
    return analytics.distance_bands(_home(spark, data_dir), centroids).select(
        "month", "category", "band", "lower_km", "visitors", "flows", "share"
    )


def od_home_daytime_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home against daytime visitors per destination and category, January 2019."""
    home = flow_jobs.od_monthly_home(spark, data_dir, flow_jobs.DAYTIME_MONTHS)
    daytime = flow_jobs.od_monthly_daytime(spark, data_dir)
    return analytics.compare_sources(home, daytime)


def visits_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly visitors per counted place of the same kind in the block group."""
    counts = supply_jobs.poi_category_counts(spark, data_dir)
    return analytics.visits_per_place(destination_inflow(spark, data_dir), counts)


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows scanned and quarantined, map totals against flow totals.

    Rows, quarantine and map totals come from one pass over the rows; the flow
    totals come from the flow job itself, since the report is there to check it.
    """
    months = flow_jobs.HOME_MONTHS
    scanned = scan_patterns(tables.foot_patterns(spark, data_dir), months)
    accounts = flows.row_accounts(scanned).groupBy("month").agg(
        F.count("*").alias("rows"),
        F.count_if("set_aside").alias("quarantined"),
        F.coalesce(F.sum("domestic"), F.lit(0)).alias("entries_total"),
        F.coalesce(F.sum("canadian"), F.lit(0)).alias("canadian_total"),
    )
    flow_totals = _home(spark, data_dir).groupBy("month").agg(F.sum("visitor_count").alias("flows_total"))
    return accounts.join(flow_totals, "month", "left").fillna(0, ["flows_total"])


def distinct_origins_approx(spark: SparkSession, data_dir: str, log2_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct home origins per destination and month.

    Works straight from the parsed map entries: duplicate lines and repeated
    origins cannot change a distinct count, so the job skips both the
    de-duplication shuffle and the flow aggregation and shuffles only sketches.
    A sketch lists the values of a small group and grows up to ``2**log2_size``
    slots, with an error of about 1 %.
    """
    patterns = tables.foot_patterns(spark, data_dir)
    rows = flows.usable_rows(patterns, months=flow_jobs.HOME_MONTHS, dedupe=False)
    entries = flows.explode_visits(rows).where(~is_canadian("origin"))
    sketch = F.hll_sketch_agg(pad_origin("origin"), log2_size)
    return entries.groupBy("month", "poi_cbg").agg(F.hll_sketch_estimate(sketch).alias("origins_est"))


def visitor_count_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of flow sizes per category and month."""
    flows_df = _home(spark, data_dir)
    q = F.percentile_approx("visitor_count", [0.5, 0.9], accuracy)
    out = flows_df.groupBy("month", "category").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        "month", "category", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def heavy_origins_approx(spark: SparkSession, data_dir: str, threshold: float = 0.001, error: float = 0.00005) -> DataFrame:
    """Origins producing at least ``threshold`` of a month's visits, from a summary of frequent items.

    No origin is counted exactly: each task keeps a bounded summary of its map
    entries.  Shares are underestimated by ``error`` at most.
    """
    rows = flows.usable_rows(tables.foot_patterns(spark, data_dir), months=flow_jobs.HOME_MONTHS)
    entries = flows.explode_visits(rows).where(~is_canadian("origin")).withColumn("origin_cbg", pad_origin("origin"))
    return frequent_items(entries, "month", "origin_cbg", "visitor_count", threshold, error)
