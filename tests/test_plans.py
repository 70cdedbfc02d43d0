"""Physical plans: pushed-down scans, no Python evaluation, no all-pairs joins."""

from __future__ import annotations

import contextlib
import io

from mobiflow.plans import flows, metro, supply


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    text = buf.getvalue()
    return text[text.index("== Physical Plan ==") :]


def test_monthly_flows_plan(spark, small_dir):
    plan = _plan(flows.od_monthly_home(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "StringContains(source_file,Foot)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "visitor_daytime_cbgs" not in scan and "location_name" not in scan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_intra_metro_flows_are_not_shuffled_for_the_lookup(spark, small_dir):
    plan = _plan(metro.od_intra_msa(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_spatial_join_is_an_equi_join(spark, small_dir):
    plan = _plan(supply.poi_totals(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    from mobiflow.plans import analytics

    plan = _plan(analytics.top_destinations_per_origin(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_no_python_in_supply_and_metro_jobs(spark, small_dir):
    for df in (metro.msa_county_lookup(spark, small_dir), supply.block_group_centroids(spark, small_dir)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_maps_are_parsed_once(spark, small_dir):
    plan = _plan(flows.od_monthly_home(spark, small_dir))
    assert plan.count("from_json") == 1


def test_a_month_is_chosen_before_the_shuffle(spark, small_dir):
    from mobiflow.plans import analytics

    plan = _plan(analytics.od_home_daytime_compare(spark, small_dir))
    # February's first day, as a date and as the days since 1970 that plans show
    assert "2019-02-01" not in plan and "17928" not in plan


def test_dense_blocks_share_their_cell_with_few_others(spark):
    from pyspark.sql import functions as F

    from mobiflow.operators.spatial import points_in_polygons, polygon_cells

    def square(x, y, side):
        return [[[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]]

    side = 1 / 128
    rows = [(f"{i}-{j}", square(i * side, j * side, side)) for i in range(40) for j in range(40)]
    rows += [("rural", square(-4.0, -4.0, 3.5)), ("empty", [[[]]])]
    shapes = spark.createDataFrame(rows, "geoid string, geometry array<array<array<array<double>>>>")
    crowd = polygon_cells(shapes).groupBy("cell_size", "cx", "cy").count().agg(F.max("count")).first()[0]
    assert crowd <= 36
    points = spark.createDataFrame([(1, side / 2, side / 2), (2, side, side), (3, -3.0, -3.0), (4, 9.0, 9.0)], "i int, x double, y double")
    found = sorted((r["i"], r["GEOID"]) for r in points_in_polygons(points, shapes).collect())
    assert found == [(1, "0-0"), (2, "0-0"), (2, "0-1"), (2, "1-0"), (2, "1-1"), (3, "rural")]


def test_rows_are_filtered_before_copies_are_dropped(spark, small_dir):
    """Map text that a job throws away does not cross the shuffle."""
    jobs = (flows.od_quarantine, flows.visitor_map_rejects, flows.patterns_complete, flows.visitor_map_text)
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        above, below = plan.rsplit("Exchange hashpartitioning", 1)
        assert "Filter" in below.split("FileScan")[0], job.__name__
    assert "visitor_home_cbgs" not in _plan(flows.od_quarantine(spark, small_dir)).split("Exchange hashpartitioning")[0]
