"""Laws relating the jobs to each other, checked on the mid-size tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from mobiflow.functions.geoids import is_canadian
from mobiflow.functions.taxonomy import CATEGORIES
from mobiflow.plans import analytics, flows, metro, supply

KEY = ["month", "origin_cbg", "category", "poi_cbg"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_shards_add_up_to_monthly(spark, mid_dir):
    home = flows.od_monthly_home(spark, mid_dir)
    months = [r["month"] for r in home.select("month").distinct().collect()]
    shards = (
        flows.od_shard_home(spark, mid_dir)
        .where(~is_canadian("origin_cbg") & F.col("month").isin(months))
        .groupBy(*KEY)
        .agg(F.sum("visitor_count").alias("visitor_count"))
    )
    assert _rows(shards, KEY + ["visitor_count"]) == _rows(home, KEY + ["visitor_count"])


def test_legacy_modes_are_bounded(spark, mid_dir):
    home = flows.od_monthly_home(spark, mid_dir).select(*KEY, F.col("visitor_count").alias("home"))
    legacy = flows.od_monthly_legacy(spark, mid_dir).select(*KEY, F.col("visitor_count").alias("legacy"))
    taxo = flows.od_monthly_legacy_taxonomy(spark, mid_dir).select(*KEY, F.col("visitor_count").alias("taxo"))
    joined = legacy.join(taxo, KEY, "full").join(home, KEY, "left")
    assert joined.where(F.col("legacy").isNotNull() & (F.col("taxo").isNull() | F.col("home").isNull())).count() == 0
    assert joined.where(F.col("legacy") > F.col("taxo")).count() == 0
    assert joined.where(F.col("taxo") > F.col("home")).count() == 0
    other = joined.where(F.col("category") != "Maintenance")
    assert other.where(F.col("taxo") != F.col("home")).count() == 0


def test_reconciliation_balances(spark, mid_dir):
    for r in analytics.flow_reconciliation(spark, mid_dir).collect():
        assert r["flows_total"] == r["entries_total"]
        assert r["quarantined"] <= r["rows"]


def test_per_file_counts_add_up_to_totals(spark, mid_dir):
    per_file = supply.poi_counts_by_shard(spark, mid_dir).groupBy("GEOID").agg(
        *[F.sum(c).alias(c) for c in CATEGORIES]
    )
    totals = supply.poi_totals(spark, mid_dir)
    cols = ["GEOID", *CATEGORIES]
    assert _rows(per_file, cols) == _rows(totals, cols)
    legacy = supply.poi_totals_legacy(spark, mid_dir).alias("l").join(totals.alias("t"), "GEOID")
    for c in ("Dining", "Education", "Health", "Recreation"):
        assert legacy.where(F.col(f"l.{c}") != F.col(f"t.{c}")).count() == 0
    assert legacy.where(F.col("l.Maintenance") > F.col("t.Maintenance")).count() == 0


def test_intra_metro_rows_are_home_rows(spark, mid_dir):
    intra = metro.od_intra_msa(spark, mid_dir).select(*KEY, "visitor_count", "id")
    home = flows.od_monthly_home(spark, mid_dir).select(*KEY, "visitor_count", "id")
    assert intra.join(home, KEY + ["visitor_count", "id"], "left_anti").count() == 0
    assert intra.count() > 0


def test_merge_last_never_exceeds_sum(spark, mid_dir):
    merged = flows.visitor_map_merge(spark, mid_dir)
    assert merged.where(F.col("last_count") > F.col("sum_count")).count() == 0


def test_intra_table_coverage_matches_job(spark, small_dir, tmp_path):
    from mobiflow.plans import exports

    written = exports.build_intra_msa(spark, small_dir, str(tmp_path / "intra"))
    direct = metro.msa_coverage(spark, small_dir)
    cols = ["month", "n_msa", "n_rows", "visitors"]
    assert _rows(written, cols) == _rows(direct, cols)
