"""Hand-derived cases: small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fixtures import (
    CROSSWALK_SCHEMA,
    METRO_SHAPE_SCHEMA,
    PATTERN_SCHEMA,
    PLACE_SCHEMA,
    POPULATION_SCHEMA,
    SHAPE_SCHEMA,
    pattern_row,
    square,
    write_table,
)
from mobiflow.plans import exports, flows, metro, supply
from mobiflow.sources.partials import totals_from_partials

F0 = "Foot_0_2019-01-01.csv.gz"
F1 = "Foot_1_2019-01-01.csv.gz"
F2 = "Foot_0_2019-02-01.csv.gz"

PATTERNS = [
    pattern_row(F0, 1, "722511", "010730001001", '{"010730002001":4,"011170301001":6}'),
    pattern_row(F0, 2, "722513", "010730001001", '{"010730002001":5,"CA:35200001":4}'),
    pattern_row(F0, 3, "449110", "010730001001", '{"010730002001":7}'),
    pattern_row(F0, 4, "611110", "060372073011", '{"060590011011":8,"010730002001":4}'),
    pattern_row(F0, 5, "522110", "060372073011", '{"060590011011":9}'),
    pattern_row(F0, 6, "621111", None, '{"060590011011":4}'),
    pattern_row(F0, 7, "713940", "060372073011", "{}"),
    pattern_row(F0, 8, "445110", "020200001011", '{"020200001012":4}'),
    pattern_row(F1, 1, "722511", "010730001001", '{"010730002001":10}'),
    pattern_row(F2, 1, "722511", "010730001001", '{"010730002001":3}'),
    # an empty map before another map of the same group
    pattern_row(F2, 2, "722511.0", "10730001001.0", "{}"),
    pattern_row(F2, 3, "722511", "10730001001", '{"010730002001":2}'),
    # a malformed map, a Canadian destination and a null home map
    pattern_row(F2, 4, "722511", "010730001001", "{'010730002001':9}"),
    pattern_row(F2, 5, "722511", "CA:35200001", '{"010730002001":9}'),
    pattern_row(F2, 6, "722511", "010730001001", None, '{"010730002001":9}'),
    # the same line delivered twice, and a file of another product
    pattern_row(F2, 3, "722511", "10730001001", '{"010730002001":2}'),
    pattern_row("Spend_0_2019-01-01.csv.gz", 1, "722511", "010730001001", '{"010730002001":50}'),
]

EXPECTED_HOME = {
    ("2019-01-01", "010730002001", "Dining", "010730001001"): 19,
    ("2019-01-01", "010730002001", "Education", "060372073011"): 4,
    ("2019-01-01", "010730002001", "Maintenance", "010730001001"): 7,
    ("2019-01-01", "011170301001", "Dining", "010730001001"): 6,
    ("2019-01-01", "020200001012", "Maintenance", "020200001011"): 4,
    ("2019-01-01", "060590011011", "Education", "060372073011"): 8,
    ("2019-02-01", "010730002001", "Dining", "010730001001"): 5,
}


def _as_dict(df, value="visitor_count"):
    return {
        (r["month"].isoformat(), r["origin_cbg"], r["category"], r["poi_cbg"]): r[value] for r in df.collect()
    }


def test_monthly_home_by_hand(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    out = flows.od_monthly_home(spark, scratch_dir)
    assert _as_dict(out) == EXPECTED_HOME
    ids = {r["id"] for r in out.collect()}
    assert "10730002001Dining10730001001" in ids


def test_legacy_last_value_and_lost_sector(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    legacy = _as_dict(flows.od_monthly_legacy(spark, scratch_dir))
    expected = dict(EXPECTED_HOME)
    expected[("2019-01-01", "010730002001", "Dining", "010730001001")] = 15
    # February's two Dining rows share one file: the later line (count 2) wins
    expected[("2019-02-01", "010730002001", "Dining", "010730001001")] = 2
    del expected[("2019-01-01", "010730002001", "Maintenance", "010730001001")]
    assert legacy == expected
    home = _as_dict(flows.od_monthly_home(spark, scratch_dir))
    assert all(v <= home[k] for k, v in legacy.items())


def test_quarantine_reasons_by_hand(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    got = {(r["source_file"], r["line_no"]): r["reason"] for r in flows.od_quarantine(spark, scratch_dir).collect()}
    assert got == {
        (F0, 5): "unmapped_category",
        (F0, 6): "missing_field",
        (F2, 4): "malformed_map",
        (F2, 5): "bad_destination",
        (F2, 6): "missing_field",
    }


def test_unaggregated_keeps_null_row_for_empty_group(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    rows = flows.od_unaggregated(spark, scratch_dir).collect()
    nulls = [r for r in rows if r["origin_cbg"] is None]
    assert [(r["source_file"], r["poi_cbg"], r["category"]) for r in nulls] == [(F0, "060372073011", "Recreation")]
    canadian = [r for r in rows if r["origin_cbg"] == "CA:35200001"]
    assert len(canadian) == 1 and canadian[0]["visitor_count"] == 4


def test_daytime_row_counts_without_home_map(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    shards = flows.od_shard_daytime(spark, scratch_dir).collect()
    assert [(r["source_file"], r["origin_cbg"], r["visitor_count"]) for r in shards] == [(F2, "010730002001", 9)]


def test_joined_text_strips_inner_braces(spark, scratch_dir):
    rows = [
        pattern_row(F0, 2, "722511", "010730001001", '{"b":5}'),
        pattern_row(F0, 1, "722513", "010730001001", '{"a":4}'),
    ]
    write_table(spark, scratch_dir, "foot_patterns", rows, PATTERN_SCHEMA)
    (r,) = flows.visitor_map_text(spark, scratch_dir).collect()
    assert r["text"] == '{"a":4,"b":5}' and r["n_rows"] == 2


def test_strict_maps(spark, scratch_dir):
    # Cells are made up: valid, empty, and each malformed kind the parser must refuse.
    texts = {
        1: '{"a":4,"b":6}',
        2: "{}",
        3: '{"a":4,}',
        4: "{'a':4}",
        5: '{"a":4.0}',
        6: '{"a":"4"}',
        7: '{"a":4',
        8: '{"a":4} trailing',
        9: '{"a":null}',
        10: ' { "a" : 4 } ',
    }
    rows = [pattern_row(F0, k, "722511", "010730001001", v) for k, v in texts.items()]
    write_table(spark, scratch_dir, "foot_patterns", rows, PATTERN_SCHEMA)
    rejected = {r["line_no"] for r in flows.visitor_map_rejects(spark, scratch_dir).collect()}
    assert rejected == {3, 4, 5, 6, 7, 8, 9}
    entries = flows.visitor_map_explode(spark, scratch_dir).collect()
    assert sorted((r["line_no"], r["origin"], r["visitor_count"]) for r in entries) == [
        (1, "a", 4),
        (1, "b", 6),
        (10, "a", 4),
    ]


def test_geoid_normalize_cases(spark, scratch_dir):
    codes = ["010730001001", "10730001001", "10730001001.0", "CA:35200001", "1073000100", "01073000100a", " 10730001001"]
    rows = [pattern_row(F0, i, "722511", c, "{}") for i, c in enumerate(codes)]
    write_table(spark, scratch_dir, "foot_patterns", rows, PATTERN_SCHEMA)
    got = {r["poi_cbg"]: (r["cbg"], r["county"], r["unpadded"], r["valid"]) for r in flows.geoid_normalize(spark, scratch_dir).collect()}
    assert got["10730001001.0"] == ("010730001001", "01073", "10730001001", True)
    assert got["10730001001"] == ("010730001001", "01073", "10730001001", True)
    for bad in ("CA:35200001", "1073000100", "01073000100a", " 10730001001"):
        assert got[bad] == (None, None, None, False)


def _shapes():
    a = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
    b = [[[[4.0, 0.0], [8.0, 0.0], [4.0, 4.0], [4.0, 0.0]]], [square(10, 0, 11, 1)]]
    return [("A", a, 1), ("B", b, 1), ("C", None, 0)]


POINTS = {
    1: ((3.0, 3.0), {"A"}),
    2: ((1.5, 1.5), set()),
    3: ((4.0, 2.0), {"A", "B"}),
    4: ((5.0, 1.0), {"B"}),
    5: ((7.0, 3.0), set()),
    6: ((10.5, 0.5), {"B"}),
    7: ((1.0, 1.5), {"A"}),
    8: ((None, None), set()),
    9: ((0.0, 0.0), {"A"}),
    10: ((0.5, 1.0), {"A"}),
}


def test_points_in_polygons_by_hand(spark, scratch_dir):
    write_table(spark, scratch_dir, "block_group_shapes", _shapes(), SHAPE_SCHEMA)
    places = [(f"k{i}", "Made-up", "722511", x, y, "Places_0_2024-01-01.csv.gz", i) for i, ((x, y), _) in POINTS.items()]
    write_table(spark, scratch_dir, "poi_places", places, PLACE_SCHEMA)
    got = {}
    for r in supply.poi_in_polygon(spark, scratch_dir).collect():
        got.setdefault(r["line_no"], set()).add(r["GEOID"])
    for i, (_, want) in POINTS.items():
        assert got.get(i, set()) == want, i
    totals = {r["GEOID"]: r["Dining"] for r in supply.poi_totals(spark, scratch_dir).collect()}
    assert totals == {"A": 5, "B": 3}
    unmatched = {r["line_no"]: r["reason"] for r in supply.poi_unmatched(spark, scratch_dir).collect()}
    assert unmatched == {2: "outside", 5: "outside", 8: "no_coordinates"}


def test_centroid_with_hole(spark, scratch_dir):
    write_table(spark, scratch_dir, "block_group_shapes", _shapes(), SHAPE_SCHEMA)
    got = {r["GEOID"]: (r["x"], r["y"], r["area"]) for r in supply.block_group_centroids(spark, scratch_dir).collect()}
    x, y, area = got["A"]
    assert area == 15.0
    assert abs(x - (16 * 2 - 1.5) / 15) < 1e-12 and abs(y - (16 * 2 - 1.5) / 15) < 1e-12
    bx, by, barea = got["B"]
    assert barea == 9.0
    assert abs(bx - (8 * (16 / 3) + 1 * 10.5) / 9) < 1e-12
    checks = {r["GEOID"]: r["problem"] for r in supply.block_group_geometry_check(spark, scratch_dir).collect()}
    assert checks == {"C": "null_geometry"}


def _metro_tables(spark, folder):
    metro_label, micro = "Metropolitan Statistical Area", "Micropolitan Statistical Area"
    cw = [
        ("10000", None, None, "A", metro_label, "c", "s", 1, 1, "Central", 1),
        ("10000", None, None, "A", metro_label, "c", "s", 13, 3, "Central", 2),
        ("10100", None, None, "B", metro_label, "c", "s", 6, 5, "Central", 3),
        ("10200", None, None, "C", metro_label, "c", "s", 6, 7, "Central", 4),
        ("10300", None, None, "D", metro_label, "c", "s", 15, 3, "Central", 5),
        ("10400", None, None, "E", micro, "c", "s", 8, 1, "Central", 6),
        ("10500", None, None, "F", metro_label, "c", "s", 8, 3, "Central", 7),
    ]
    pop = [
        ("10000", "A", 60, 2020),
        ("10000", "A", 50, 2020),
        ("10100", "B", 100, 2020),
        ("10200", "C", 100, 2020),
        ("10300", "D", 900, 2020),
        ("10400", "E", 800, 2020),
        ("10500", "F", 700, 2020),
    ]
    shapes = [(c, c, "M1", 1) for c in ("10000", "10100", "10200", "10300", "10400")]
    write_table(spark, folder, "cbsa_crosswalk", cw, CROSSWALK_SCHEMA)
    write_table(spark, folder, "metro_population", pop, POPULATION_SCHEMA)
    write_table(spark, folder, "metro_shapes", shapes, METRO_SHAPE_SCHEMA)


def test_top_metros_by_hand(spark, scratch_dir):
    _metro_tables(spark, scratch_dir)
    top = [(r["msa"], r["pop"], r["rank"]) for r in metro.msa_top_n(spark, scratch_dir, n=2).orderBy("rank").collect()]
    assert top == [("10000", 110, 1), ("10100", 100, 2)]
    lookup = {r["countyfips"]: r["msa"] for r in metro.msa_county_lookup(spark, scratch_dir, n=2).collect()}
    assert lookup == {"01001": "10000", "13003": "10000", "06005": "10100"}


def test_partial_counts_with_different_columns(spark, scratch_dir):
    folder = f"{scratch_dir}/partials"
    import os

    os.makedirs(f"{folder}/one")
    os.makedirs(f"{folder}/two")
    with open(f"{folder}/one/part.csv", "w") as f:
        f.write("GEOID,Dining,Health\n01,1.0,2.0\n")
    with open(f"{folder}/two/part.csv", "w") as f:
        f.write("GEOID,Education,Health\n01,7,3\n")
    (r,) = totals_from_partials(spark, folder).collect()
    assert (r["GEOID"], r["Dining"], r["Education"], r["Health"], r["Maintenance"], r["Recreation"]) == ("01", 1, 7, 5, 0, 0)


def test_monthly_table_rerun_replaces_only_its_months(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    table = f"{scratch_dir}/table"
    first = sorted(map(tuple, exports.build_monthly_home(spark, scratch_dir, table, ["2019-01", "2019-02"]).collect()))
    again = sorted(map(tuple, exports.build_monthly_home(spark, scratch_dir, table, ["2019-02"]).collect()))
    assert first == again
    assert {r[0] for r in first} == {dt.date(2019, 1, 1), dt.date(2019, 2, 1)}


def test_export_round_trip_keeps_codes(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    out = exports.od_monthly_export(spark, scratch_dir, f"{scratch_dir}/export")
    got = {(r["month"].isoformat(), r["visitor_home_cbgs"], r["category"], r["poi_cbg"]): r["visitor_count"] for r in out.collect()}
    assert got == EXPECTED_HOME
    import glob

    files = glob.glob(f"{scratch_dir}/export/month=*/*.csv")
    assert len(files) == 2
    import csv

    for path in files:
        with open(path, newline="") as f:
            lines = list(csv.reader(f))
        assert lines[0] == ["id", "visitor_count", "poi_cbg", "visitor_home_cbgs", "category"]
        ids = [row[0] for row in lines[1:]]
        assert ids == sorted(ids)
        assert all(len(row[2]) == 12 and len(row[3]) == 12 for row in lines[1:])


def test_export_in_ordered_parts(spark, scratch_dir):
    import csv
    import glob

    from mobiflow.sources import sinks

    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    home = flows.od_monthly_home(spark, scratch_dir).select("month", "id", "visitor_count")
    sinks.write_month_csv(home, f"{scratch_dir}/parts", "id", parts=4)
    for folder in glob.glob(f"{scratch_dir}/parts/month=*"):
        ids = []
        for path in sorted(glob.glob(f"{folder}/*.csv")):
            with open(path, newline="") as f:
                ids.extend(row[0] for row in list(csv.reader(f))[1:])
        assert ids == sorted(ids)


def test_quarantine_table_by_month(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    back = exports.write_quarantine(spark, scratch_dir, f"{scratch_dir}/quarantine")
    got = {(r["month"].isoformat(), r["line_no"], r["reason"]) for r in back.collect()}
    assert ("2019-02-01", 4, "malformed_map") in got and len(got) == 5
    # Once the month's rows are corrected, those set aside before are gone.
    write_table(spark, scratch_dir, "foot_patterns", [], PATTERN_SCHEMA)
    back = exports.write_quarantine(spark, scratch_dir, f"{scratch_dir}/quarantine", ["2019-02"])
    assert back.where("month = '2019-02-01'").count() == 0


def test_place_totals_csv_and_per_file_outputs(spark, scratch_dir):
    import glob

    write_table(spark, scratch_dir, "block_group_shapes", _shapes(), SHAPE_SCHEMA)
    places = [(f"k{i}", "Made-up", "722511", x, y, f"Places_{i % 2}_2024-01-01.csv.gz", i) for i, ((x, y), _) in POINTS.items()]
    write_table(spark, scratch_dir, "poi_places", places, PLACE_SCHEMA)
    back = exports.write_poi_totals(spark, scratch_dir, f"{scratch_dir}/totals")
    assert {r["GEOID"]: r["Dining"] for r in back.collect()} == {"A": 5, "B": 3}
    assert len(glob.glob(f"{scratch_dir}/totals/*.csv")) == 1
    exports.write_poi_counts_by_file(spark, scratch_dir, f"{scratch_dir}/per_file")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/per_file/out_name=*"))
    assert folders == ["out_name=Places_0_2024-01-01.csv", "out_name=Places_1_2024-01-01.csv"]


def test_geometry_checks_in_order(spark, scratch_dir):
    ok = [[square(0, 0, 1, 1)]]
    open_ring = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]]]
    short = [[[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]]]
    bad = [[[[0.0, 0.0], [1.0, 0.0, 2.0], [1.0, 1.0], [0.0, 0.0]]]]
    rows = [("ok", ok, 1), ("open", open_ring, 1), ("short", short, 1), ("bad", bad, 1), ("none", None, 0)]
    write_table(spark, scratch_dir, "block_group_shapes", rows, SHAPE_SCHEMA)
    got = {r["GEOID"]: r["problem"] for r in supply.block_group_geometry_check(spark, scratch_dir).collect()}
    assert got == {"open": "open_ring", "short": "short_ring", "bad": "bad_vertex", "none": "null_geometry"}


def test_partial_parquet_with_different_columns(spark, scratch_dir):
    from mobiflow.sources.partials import totals_from_partial_parquet

    spark.createDataFrame([("01", 1.0, 2.0)], "GEOID string, Dining double, Health double").write.parquet(
        f"{scratch_dir}/pq/one"
    )
    spark.createDataFrame([("01", 7.0, 3.0), ("02", 1.0, 0.0)], "GEOID string, Education double, Health double").write.parquet(
        f"{scratch_dir}/pq/two"
    )
    got = {r["GEOID"]: tuple(r)[1:] for r in totals_from_partial_parquet(spark, f"{scratch_dir}/pq").collect()}
    assert got == {"01": (1, 7, 5, 0, 0), "02": (0, 1, 0, 0, 0)}


def test_heavily_repeated_line_counts_once(spark, scratch_dir):
    # One made-up line delivered hundreds of times: a third of all rows are its copies.
    copies = [pattern_row(F1, 1, "722511", "010730001001", '{"010730002001":10}')] * (2 * len(PATTERNS) * 10)
    rows = PATTERNS * 10 + copies
    write_table(spark, scratch_dir, "foot_patterns", rows, PATTERN_SCHEMA)
    out = flows.od_monthly_home(spark, scratch_dir)
    assert _as_dict(out) == EXPECTED_HOME
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain(mode="extended")
    physical = buf.getvalue().split("== Physical Plan ==")[1]
    # copies are folded by a partial aggregate before the de-duplication shuffle
    assert "partial_first" in physical


def test_tasks_of_per_file_sums_grow_with_the_lines(spark, monkeypatch):
    from mobiflow.operators import flows as operators

    monkeypatch.setattr(operators, "LINES_PER_TASK", 1)
    rows = [pattern_row(F0, n, "722511", "010730001001", '{"010730002001":4,"010730002002":1}') for n in range(40)]
    lines = spark.createDataFrame(rows, PATTERN_SCHEMA)
    for job in (operators.merged_maps, operators.unaggregated_entries, operators.shard_flows):
        out = job(lines)
        assert out.rdd.getNumPartitions() == 40, job.__name__
        assert out.count() == 2


def test_tasks_of_daytime_sums_grow_with_the_lines(spark, monkeypatch):
    from mobiflow.operators import flows as operators

    monkeypatch.setattr(operators, "LINES_PER_TASK", 1)
    rows = [pattern_row(F0, n, "722511", "010730001001", None, '{"010730002001":4}') for n in range(40)]
    out = operators.shard_flows(spark.createDataFrame(rows, PATTERN_SCHEMA), operators.DAYTIME)
    assert out.rdd.getNumPartitions() == 40
    assert [row["visitor_count"] for row in out.collect()] == [160]


def test_monthly_sums_of_files_use_the_tasks_asked_for(spark, scratch_dir):
    write_table(spark, scratch_dir, "foot_patterns", PATTERNS, PATTERN_SCHEMA)
    exports.write_shard_files(spark, scratch_dir, f"{scratch_dir}/files")
    out = exports.monthly_from_shard_files(spark, f"{scratch_dir}/files", tasks=30)
    assert out.rdd.getNumPartitions() == 30
    assert _as_dict(out) == EXPECTED_HOME


def test_supply_totals_follow_a_callers_taxonomy(spark, small_dir):
    from mobiflow.plans import supply

    banks = supply.poi_totals(spark, small_dir, {"Bank": ("522",), "Dining": ("722",)})
    dining = supply.poi_totals(spark, small_dir).agg(F.sum("Dining")).first()[0]
    assert banks.columns == ["GEOID", "Bank", "Dining"]
    found = banks.agg(F.sum("Bank"), F.sum("Dining")).first()
    assert found[0] > 0 and found[1] == dining


def test_distance_to_an_unknown_point_is_null(spark):
    from mobiflow.functions.geometry import great_circle_km

    row = spark.sql("select 1D as x, 2D as y, cast(null as double) as z")
    assert row.select(great_circle_km(*[F.col(c) for c in "xyzy"])).first()[0] is None
