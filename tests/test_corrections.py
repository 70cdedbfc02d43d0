"""Stored flows follow withdrawn and replaced files, in any order and any batches."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from mobiflow.streaming.corrections import MonthlyFlows

LINES = "source_file string, version string, line_no long, naics_code string, poi_cbg string, visitor_home_cbgs string, visitor_daytime_cbgs string"
JAN, ALSO_JAN, FEB = "Foot_0_2019-01-01.csv.gz", "Foot_1_2019-01-01.csv.gz", "Foot_0_2019-02-01.csv.gz"


def _line(file, version, line, count):
    return (file, version, line, "722511", "010010001001", f'{{"010010001002":{count}}}', None)


def test_changes_replace_and_withdraw(spark, scratch_dir):
    lines = spark.createDataFrame(
        [_line(JAN, "1", 1, 5), _line(JAN, "2", 1, 7), _line(ALSO_JAN, "1", 1, 10), _line(ALSO_JAN, "1", 1, 10), _line(FEB, "1", 1, 0)], LINES
    )

    def changed(flows, *changes):
        flows.apply(spark.createDataFrame(changes, "source_file string, version string"), lines)
        return {(str(r["month"]), r["visitor_count"]) for r in flows.table().collect()}

    flows = MonthlyFlows(spark, f"{scratch_dir}/a", ["2019-01", "2019-02"])
    assert flows.table().count() == 0
    first = changed(flows, (JAN, "1"), (ALSO_JAN, "1"), (FEB, "1"))
    assert first == {("2019-01-01", 15), ("2019-02-01", 0)}
    assert changed(flows, (JAN, "2")) == {("2019-01-01", 17), ("2019-02-01", 0)}
    runs = flows.versions().agg(F.max("run")).first()[0]
    assert changed(flows, (JAN, "2"), ("Foot_9_2019-01-01.csv.gz", None)) == {("2019-01-01", 17), ("2019-02-01", 0)}
    assert flows.versions().agg(F.max("run")).first()[0] == runs  # nothing was written
    # A new object carries on from what is stored.
    flows = MonthlyFlows(spark, f"{scratch_dir}/a", ["2019-01", "2019-02"])
    assert changed(flows, (FEB, None), (JAN, None)) == {("2019-01-01", 10)}
    assert changed(flows, (ALSO_JAN, None)) == set()
    assert changed(flows, (FEB, "1"), (ALSO_JAN, "1"), (JAN, "1")) == first


def _spoil(folder):
    """Make every stored file unreadable, so that reading one stops with an error."""
    files = list(Path(folder).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made up for the test")


def test_unchanged_files_and_replaced_months_stay_unread(spark, scratch_dir):
    lines = spark.createDataFrame([_line(JAN, "1", 1, 5), _line(ALSO_JAN, "1", 1, 10), _line(JAN, "2", 1, 7)], LINES)
    lines.write.partitionBy("version").parquet(f"{scratch_dir}/lines")
    stored = spark.read.schema(LINES).parquet(f"{scratch_dir}/lines")
    flows = MonthlyFlows(spark, f"{scratch_dir}/a", ["2019-01"])
    flows.apply(spark.createDataFrame([(JAN, "1"), (ALSO_JAN, "1")], "source_file string, version string"), stored)
    _spoil(f"{scratch_dir}/lines/version=1")
    flows.apply(spark.createDataFrame([(JAN, "2")], "source_file string, version string"), stored)
    _spoil(f"{scratch_dir}/a/months/run=1")
    assert [row["visitor_count"] for row in flows.table().collect()] == [17]


def test_repeated_origins_are_added_and_taken_off(spark, scratch_dir):
    twice = '{"010010001002":3,"010010001002":4,"CA:35200001":9}'
    lines = spark.createDataFrame([(JAN, "1", 1, "722511", "010010001001", twice, None), _line(ALSO_JAN, "1", 1, 1)], LINES)
    flows = MonthlyFlows(spark, f"{scratch_dir}/a", ["2019-01"])
    for version, total in (("1", 8), (None, 1)):
        flows.apply(spark.createDataFrame([(JAN, version), (ALSO_JAN, "1")], "source_file string, version string"), lines)
        assert [row["visitor_count"] for row in flows.table().collect()] == [total]
