"""Raw file scans: gzip CSV, doubled quotes, header case, folder listings, GeoJSON."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from mobiflow.functions.geometry import covers_point, geometry_from_geojson, prepared_parts
from mobiflow.sources import landing
from mobiflow.operators import flows
from mobiflow.sources.patterns import land_pattern_csv, read_pattern_csv, read_places_csv


def _write_gz(path: str, text: str) -> None:
    with gzip.open(path, "wt", newline="") as f:
        f.write(text)


def test_pattern_csv_scan(spark, scratch_dir):
    # Made-up delivery files: upper-case header, quoted maps with doubled quotes.
    header = "PLACEKEY,NAICS_CODE,POI_CBG,VISITOR_HOME_CBGS,VISITOR_DAYTIME_CBGS\n"
    body = 'k1,722511,010730001001,"{""010730002001"":4,""CA:35200001"":5}",\n'
    _write_gz(f"{scratch_dir}/Foot_0_2019-01-01.csv.gz", header + body)
    _write_gz(f"{scratch_dir}/Spend_0_2019-01-01.csv.gz", header + body)
    rows = read_pattern_csv(spark, scratch_dir).collect()
    assert len(rows) == 1
    (r,) = rows
    assert r["source_file"] == "Foot_0_2019-01-01.csv.gz"
    assert r["poi_cbg"] == "010730001001"
    assert r["visitor_home_cbgs"] == '{"010730002001":4,"CA:35200001":5}'
    assert r["visitor_daytime_cbgs"] is None


def test_places_csv_scan(spark, scratch_dir):
    # Made-up places file with a code keeping its text form and a missing coordinate.
    text = "PLACEKEY,NAICS_CODE,LONGITUDE,LATITUDE\nk1,722511.0,-86.5,32.4\nk2,061110,,32.5\n"
    _write_gz(f"{scratch_dir}/Places_0_2024-01-01.csv.gz", text)
    rows = {r["placekey"]: r for r in read_places_csv(spark, scratch_dir).collect()}
    assert rows["k1"]["naics_code"] == "722511.0" and rows["k1"]["longitude"] == -86.5
    assert rows["k2"]["naics_code"] == "061110" and rows["k2"]["longitude"] is None


def test_folder_listing_summary(spark, scratch_dir):
    for name, size in [("Foot_0_2019-01-01.csv.gz", 10), ("Foot_1_2019-02-01.csv.gz", 20), ("Places_0_2024-01-01.csv.gz", 5)]:
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(b"x" * size)
    listed = landing.list_files(spark, scratch_dir, "*.csv.gz")
    summary = {r["product"]: r for r in landing.summary(listed).collect()}
    assert summary["patterns"]["n_files"] == 2 and summary["patterns"]["total_bytes"] == 30
    assert summary["patterns"]["first_month"].isoformat() == "2019-01-01"
    assert summary["places"]["n_deliveries"] == 1
    chosen = landing.manifest(listed, "patterns", "2019-02-01", "2019-02-28").collect()
    assert [r["file_name"] for r in chosen] == ["Foot_1_2019-02-01.csv.gz"]


def test_geojson_polygon_wrapped_as_one_part(spark):
    rows = [
        ('{"type":"Polygon","coordinates":[[[0,0],[2,0],[2,2],[0,2],[0,0]]]}',),
        ('{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,6],[5,5]]]]}',),
    ]
    df = spark.createDataFrame(rows, "g string").select(geometry_from_geojson(F.col("g")).alias("geometry"))
    df = df.select(prepared_parts(F.col("geometry")).alias("parts"))
    got = df.select(
        covers_point(F.col("parts"), F.lit(1.0), F.lit(1.0)).alias("a"),
        covers_point(F.col("parts"), F.lit(5.5), F.lit(5.5)).alias("b"),
    ).collect()
    assert [(r["a"], r["b"]) for r in got] == [(True, False), (True, True)]


def test_landing_numbers_lines_per_file(spark, scratch_dir):
    # Made-up deliveries: two files of three lines each.
    header = "placekey,naics_code,poi_cbg,visitor_home_cbgs,visitor_daytime_cbgs\n"
    for shard in (0, 1):
        body = "".join(
            f'k{shard}{i},722511,010730001001,"{{""010730002001"":{4 + i}}}",\n' for i in range(3)
        )
        _write_gz(f"{scratch_dir}/Foot_{shard}_2019-01-01.csv.gz", header + body)
    landed = land_pattern_csv(spark, scratch_dir, f"{scratch_dir}/landed")
    got = sorted((r["source_file"], r["line_no"], r["placekey"]) for r in landed.collect())
    assert got == [
        ("Foot_0_2019-01-01.csv.gz", 1, "k00"),
        ("Foot_0_2019-01-01.csv.gz", 2, "k01"),
        ("Foot_0_2019-01-01.csv.gz", 3, "k02"),
        ("Foot_1_2019-01-01.csv.gz", 1, "k10"),
        ("Foot_1_2019-01-01.csv.gz", 2, "k11"),
        ("Foot_1_2019-01-01.csv.gz", 3, "k12"),
    ]
    (r,) = flows.od_monthly(landed, None).collect()
    assert (r["origin_cbg"], r["visitor_count"]) == ("010730002001", 2 * (4 + 5 + 6))


def test_csv_files_with_other_column_orders_are_refused(spark, scratch_dir):
    import pytest

    from mobiflow.sources.patterns import read_pattern_csv

    for name, head in (("Foot_1_2019-01-01.csv", "naics_code,poi_cbg"), ("Foot_2_2019-01-01.csv", "poi_cbg,naics_code")):
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write(f"{head}\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_pattern_csv(spark, scratch_dir).collect()


def test_a_rerun_month_without_rows_ends_up_empty(spark, scratch_dir):
    from mobiflow.sources.sinks import read_by_month, write_by_month

    rows = spark.sql("SELECT date(m) AS month, 1 AS v FROM VALUES ('2019-01-01'), ('2019-02-01'), ('2019-03-01') AS t(m)")
    months = ("2019-01", "2019-02")
    write_by_month(rows, scratch_dir + "/t")
    write_by_month(rows.where("month = '2019-01-01'"), scratch_dir + "/t", months=months)
    assert sorted(str(r["month"]) for r in read_by_month(spark, scratch_dir + "/t").collect()) == ["2019-01-01", "2019-03-01"]
