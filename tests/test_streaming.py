"""Streaming and incremental jobs: batch cuts and restarts do not change results."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import assert_same
from mobiflow.plans import flows_sql, streams_sql, supply_sql
from mobiflow.streaming import jobs
from mobiflow.streaming.lines import merged_ranges, taken_ranges

STATIC = ("block_group_shapes", "cbsa_crosswalk", "metro_population", "metro_shapes")


def _stage(src_dir: str, dst_dir: str, name: str, parts: list) -> list[str]:
    """Write row subsets of a table as separate arrival files, oldest first."""
    paths = []
    now = time.time() - 1000
    for i, table in enumerate(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def _split(table, n):
    step = (table.num_rows + n - 1) // n
    return [table.slice(i * step, step) for i in range(n)]


def _landing(tmp, src):
    os.makedirs(tmp, exist_ok=True)
    for name in STATIC:
        shutil.copy(f"{src}/{name}.parquet", f"{tmp}/{name}.parquet")


def test_ingest_ledger_survives_restart(spark, small_dir, scratch_dir):
    landed = pq.read_table(f"{small_dir}/landed_files.parquet")
    landed = landed.sort_by([("landed_at", "ascending"), ("file_name", "ascending")])
    parts = _split(landed, 3)
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    state = f"{scratch_dir}/state"
    _stage(small_dir, incoming, "landed_files", parts[:2])
    jobs.ingest_new(spark, incoming, state, max_files=1)
    for i, part in enumerate(parts[2:], start=2):
        path = f"{incoming}/landed_files-{i:03d}.parquet"
        pq.write_table(part, path)
    out = jobs.ingest_new(spark, incoming, state, max_files=1)
    ledger = out.select("file_name", "product", "data_month", "n_bytes", "landed_at", "skipped")
    assert_same(ledger, streams_sql.INGEST_LEDGER, small_dir)


def test_incremental_monthly_equals_full_run(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    _landing(data, small_dir)
    shutil.copy(f"{small_dir}/foot_patterns.parquet", f"{data}/foot_patterns.parquet")
    landed = pq.read_table(f"{small_dir}/landed_files.parquet").sort_by("landed_at")
    parts = _split(landed, 4)
    state = f"{scratch_dir}/state"
    _stage(small_dir, data, "landed_files", parts[:2])
    jobs.refresh_monthly_home(spark, data, state, max_files=1)
    now = time.time()
    for i, part in enumerate(parts[2:], start=2):
        path = f"{data}/landed_files-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (now + i, now + i))
    out = jobs.refresh_monthly_home(spark, data, state, max_files=1)
    assert_same(out, streams_sql.LANDED_MONTHLY_HOME_FLOWS, small_dir)


def test_stream_monthly_dedupes_across_batches(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    _landing(data, small_dir)
    table = pq.read_table(f"{small_dir}/foot_patterns.parquet")
    # reverse order so copies of a line fall into different arrival files
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    first, second = _split(table, 2)
    again = table.filter(pc.equal(table["line_no"], 1))
    state = f"{scratch_dir}/state"
    _stage(small_dir, data, "foot_patterns", [first])
    jobs.stream_monthly_home(spark, data, state, max_files=1)
    now = time.time()
    for i, part in enumerate([second, again], start=1):
        path = f"{data}/foot_patterns-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (now + i, now + i))
    out = jobs.stream_monthly_home(spark, data, state, max_files=1)
    assert_same(out, flows_sql.MONTHLY_HOME_FLOWS, small_dir)
    # Nothing new: the result stays, and what is remembered grows with the files.
    assert_same(jobs.stream_monthly_home(spark, data, state), flows_sql.MONTHLY_HOME_FLOWS, small_dir)
    ranges = taken_ranges(spark, f"{state}/lines")
    assert ranges.count() == ranges.select("source_file").distinct().count()


def test_stream_poi_totals_equals_batch(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    _landing(data, small_dir)
    places = pq.read_table(f"{small_dir}/poi_places.parquet")
    _stage(small_dir, data, "poi_places", _split(places, 3))
    out = jobs.stream_poi_totals(spark, data, f"{scratch_dir}/state", max_files=1)
    assert_same(out, supply_sql.BLOCK_GROUP_TOTALS, small_dir)


def test_deliveries_stream_any_cut(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    os.makedirs(data)
    landed = pq.read_table(f"{small_dir}/landed_files.parquet")
    _stage(small_dir, data, "landed_files", _split(landed, 3))
    out = jobs.stream_deliveries_by_month(spark, data, f"{scratch_dir}/state", max_files=1)
    assert_same(out, streams_sql.DELIVERIES_BY_MONTH, small_dir)


def test_tables_stored_as_folders(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/data"
    spark.read.parquet(f"{small_dir}/landed_files.parquet").repartition(3).write.parquet(f"{data}/landed_files.parquet")
    patterns = spark.read.parquet(f"{small_dir}/foot_patterns.parquet")
    patterns.repartition("source_file").write.partitionBy("source_file").parquet(f"{data}/foot_patterns.parquet")
    assert_same(jobs.ingest_new(spark, data, f"{scratch_dir}/ingest"), streams_sql.INGEST_LEDGER, small_dir)
    assert_same(jobs.stream_monthly_home(spark, data, f"{scratch_dir}/monthly"), flows_sql.MONTHLY_HOME_FLOWS, small_dir)


def test_line_ranges_merge(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 2, 5), ("a", 7, 7), ("a", 3, 4), ("b", 9, 9)]
    merged = merged_ranges(spark.createDataFrame(rows, "source_file string, first long, last long"))
    assert sorted(map(tuple, merged.collect())) == [("a", 1, 5), ("a", 7, 7), ("b", 9, 9)]
