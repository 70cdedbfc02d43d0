"""Network jobs: flow graphs of block groups and the gravity model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.functions.geometry import great_circle_km
from mobiflow.operators import analytics, flows, gravity, graph
from mobiflow.plans import flows as flow_jobs
from mobiflow.plans import metro as metro_jobs
from mobiflow.plans import supply as supply_jobs
from mobiflow.sources import tables

JANUARY = ("2019-01",)


def flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of block groups in the January home-flow network."""
    pairs = flows.pair_flows(tables.foot_patterns(spark, data_dir), JANUARY)
    edges = pairs.select(
        F.col("origin_cbg").alias("src"), F.col("poi_cbg").alias("dst"), F.col("visitor_count").cast("double").alias("weight")
    )
    return graph.pagerank(edges).select(F.col("node").alias("cbg"), "score")


def flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected travel areas from the January intra-metro home flows."""
    intra = metro_jobs.od_intra_msa(spark, data_dir, JANUARY)
    edges = intra.select(F.col("origin_cbg").alias("src"), F.col("poi_cbg").alias("dst")).distinct()
    out = graph.connected_components(edges)
    return out.select(F.col("node").alias("cbg"), "component", "size")


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of block groups travelling mostly among themselves, per month.

    Weighted label propagation on each month's undirected home-flow graph.
    All months run as one graph whose nodes are (month, block group), so the
    months share every iteration.  ``internal_share`` is the fraction of the
    block group's flow volume (both directions) that stays within its
    community.
    """
    home = flow_jobs.od_monthly_home(spark, data_dir)

    def tag(c: str):
        return F.concat_ws("|", F.col("month").cast("string"), F.col(c))

    edges = home.groupBy(tag("origin_cbg").alias("src"), tag("poi_cbg").alias("dst")).agg(
        F.sum("visitor_count").alias("weight")
    )
    out = graph.label_propagation(edges)
    parts = F.split(F.col("node"), r"\|")
    return out.select(
        parts[0].cast("date").alias("month"),
        parts[1].alias("cbg"),
        F.split(F.col("community"), r"\|")[1].alias("community"),
        "size",
        "internal_share",
    )


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month fit of flows on origin size, destination supply and distance."""
    pairs = flows.pair_flows(tables.foot_patterns(spark, data_dir), flow_jobs.HOME_MONTHS)
    origin_size = pairs.groupBy("month", "origin_cbg").agg(F.sum("visitor_count").alias("origin_size"))
    dest_size = supply_jobs.poi_category_counts(spark, data_dir).groupBy(F.col("GEOID").alias("poi_cbg")).agg(
        F.sum("n").alias("dest_size")
    )
    centroids = supply_jobs.block_group_centroids(spark, data_dir)
    located = analytics.with_centroids(pairs, centroids, ("origin", "poi"))
    km = great_circle_km(F.col("origin_x"), F.col("origin_y"), F.col("poi_x"), F.col("poi_y"))
    rows = (
        located.withColumn("km", km)
        .join(origin_size, ["month", "origin_cbg"])
        .join(dest_size, "poi_cbg")
    )
    return gravity.solve(spark, gravity.moment_sums(gravity.design(rows)))
