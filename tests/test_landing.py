"""Raw files reach the stored tables once, whatever the batches and restarts."""

from __future__ import annotations

import gzip
import os

from mobiflow.plans import flows
from mobiflow.streaming.landing import land_new_files, landed_lines, taken_files

HOME = '"{""010010001001"":5}"'


def _deliver(folder: str, name: str, *lines: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with gzip.open(f"{folder}/{name}", "wt", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_files_land_once(spark, scratch_dir):
    # Made-up deliveries, with a quoted line break, outer spaces and a repeated name.
    raw, stored = f"{scratch_dir}/raw", f"{scratch_dir}/stored"
    patterns = "PLACEKEY,LOCATION_NAME,NAICS_CODE,POI_CBG,VISITOR_HOME_CBGS,RAW_VISIT_COUNTS"
    _deliver(f"{raw}/a", "Foot_0_2019-01-01.csv.gz", patterns, f'p1," Joe ""X"", Ltd\nInn ",722511,010010001001,{HOME},7', f"p2,,722511,010010001002,{HOME},x")
    _deliver(f"{raw}/a", "Spend_0_2019-01-01.csv.gz", patterns, "p9,,,,,")
    land_new_files(spark, raw, stored)
    _deliver(f"{raw}/b", "Foot_1_2019-01-01.csv.gz", patterns, f"p3,Three,722511,010010001001,{HOME},1")
    _deliver(f"{raw}/b", "Places_0_2024-01-01.csv.gz", "placekey,location_name,naics_code,longitude,latitude", "p1,Joe,0722,-86.5,32.5", "p2,,,,")
    _deliver(f"{raw}/b", "Foot_0_2019-01-01.csv.gz", patterns, f"p1,Again,722511,010010001001,{HOME},9")
    land_new_files(spark, raw, stored, max_files=1)
    land_new_files(spark, raw, stored)

    rows = {(r["source_file"][:6], r["line_no"]): r for r in landed_lines(spark, stored, "patterns").collect()}
    assert sorted(rows) == [("Foot_0", 1), ("Foot_0", 2), ("Foot_1", 1)]
    assert rows["Foot_0", 1]["location_name"] == ' Joe "X", Ltd\nInn '
    assert rows["Foot_0", 1]["raw_visit_counts"] == 7
    assert rows["Foot_0", 2]["location_name"] is None and rows["Foot_0", 2]["raw_visit_counts"] is None
    places = [(r["line_no"], r["naics_code"], r["longitude"]) for r in landed_lines(spark, stored, "places").orderBy("line_no").collect()]
    assert places == [(1, "0722", -86.5), (2, None, None)]
    assert taken_files(spark, stored).count() == 3
    # The flow jobs run on what was landed.
    sums = {(r["poi_cbg"], r["visitor_count"]) for r in flows.od_monthly_home(spark, stored).collect()}
    assert sums == {("010010001001", 10), ("010010001002", 5)}


def test_many_small_files_land_in_one_batch(spark, scratch_dir):
    raw, stored = f"{scratch_dir}/raw", f"{scratch_dir}/stored"
    for number in range(40):  # made-up deliveries
        _deliver(raw, f"Places_{number}_2024-01-01.csv.gz", "placekey,naics_code", f"p{number},722511")
    land_new_files(spark, raw, stored, max_bytes=1 << 20)
    assert landed_lines(spark, stored, "places").select("placekey").distinct().count() == 40
    assert [name for name in os.listdir(f"{stored}/taken-files") if name.startswith("batch=")] == ["batch=0"]


def test_nothing_landed(spark, scratch_dir):
    assert landed_lines(spark, scratch_dir, "places").count() == 0
