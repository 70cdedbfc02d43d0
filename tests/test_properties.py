"""Properties: results do not depend on row order, file cuts or grid cell size."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import PATTERN_SCHEMA, pattern_row, write_table
from mobiflow.functions.geometry import covers_point, prepared_parts
from mobiflow.operators import flows
from mobiflow.operators.spatial import points_in_polygons
from mobiflow.sources import tables

ORIGINS = ["010730002001", "011170301001", "060590011011", "CA:35200001"]


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        f = f"Foot_{rnd.randint(0, 2)}_2019-0{rnd.randint(1, 2)}-01.csv.gz"
        entries = {o: rnd.randint(4, 20) for o in rnd.sample(ORIGINS, rnd.randint(0, 3))}
        text = "{" + ",".join(f'"{k}":{v}' for k, v in entries.items()) + "}"
        rows.append(pattern_row(f, i, rnd.choice(["722511", "449110", "611110"]), "010730001001", text))
    return rows


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_sum_mode_ignores_order_and_last_never_exceeds(spark, tmp_path_factory, seed):
    rows = _random_rows(seed, 30)
    folder_a = str(tmp_path_factory.mktemp("a"))
    folder_b = str(tmp_path_factory.mktemp("b"))
    write_table(spark, folder_a, "foot_patterns", rows, PATTERN_SCHEMA)
    shuffled = rows[:] + rows[:3]
    random.Random(seed + 1).shuffle(shuffled)
    spark.createDataFrame(shuffled, PATTERN_SCHEMA).repartition(3).write.mode("overwrite").parquet(
        f"{folder_b}/foot_patterns.parquet"
    )
    a = flows.od_monthly(tables.foot_patterns(spark, folder_a), None)
    b = flows.od_monthly(tables.foot_patterns(spark, folder_b), None)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    last = flows.od_monthly_last_value(tables.foot_patterns(spark, folder_a), None)
    summed = {tuple(r[:4]): r["visitor_count"] for r in a.collect()}
    for r in last.collect():
        assert r["visitor_count"] <= summed[tuple(r[:4])]


@pytest.mark.parametrize("cell", [0.125, 0.3, 1.0, 7.5])
def test_grid_join_equals_all_pairs(spark, small_dir, cell):
    shapes = tables.block_group_shapes(spark, small_dir).where(F.col("geoid").startswith("01"))
    places = tables.poi_places(spark, small_dir).select(
        "source_file", "line_no", F.col("longitude").alias("x"), F.col("latitude").alias("y")
    )
    fast = points_in_polygons(places, shapes, cell_size=cell).select("source_file", "line_no", "GEOID")
    prepared = shapes.where(F.col("geometry").isNotNull()).select(
        F.col("geoid").alias("GEOID"), prepared_parts(F.col("geometry")).alias("parts")
    )
    brute = (
        places.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .crossJoin(prepared)
        .where(covers_point(F.col("parts"), F.col("x"), F.col("y")))
        .select("source_file", "line_no", "GEOID")
    )
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.collect()))


def _python_accepts(text: str):
    """Reference decision in plain Python: strict object of whole-number counts.

    Every key-value pair is kept in order, a repeated key included.
    """
    import json

    pairs = []
    try:
        value = json.loads(text, object_pairs_hook=lambda kv: pairs.append(kv) or dict(kv))
    except ValueError:
        return None
    if not isinstance(value, dict) or len(pairs) != 1:
        return None
    (kv,) = pairs
    if any(not isinstance(v, int) or isinstance(v, bool) or not -(2**63) <= v < 2**63 for _, v in kv):
        return None
    return list(kv)


codes = st.sampled_from(["010730002001", "CA:35200001", "11117030100", "a b", "x"])
entry_lists = st.lists(st.tuples(codes, st.integers(-5, 10**12)), max_size=5)
# Corruptions mimic the kinds seen in deliveries; all texts are made up.
corruptions = st.sampled_from(["", "trailing_comma", "single_quotes", "float", "cut", "junk", "spaces"])


def _render(entries, how):
    body = ",".join(f'"{k}":{v}' for k, v in entries)
    text = "{" + body + "}"
    if how == "trailing_comma" and entries:
        text = "{" + body + ",}"
    elif how == "single_quotes":
        text = text.replace('"', "'")
    elif how == "float" and entries:
        text = text.replace(f":{entries[0][1]}", f":{entries[0][1]}.0", 1)
    elif how == "cut" and len(text) > 3:
        text = text[: len(text) // 2]
    elif how == "junk":
        text = text + " x"
    elif how == "spaces":
        text = " { " + " , ".join(f'"{k}" : {v}' for k, v in entries) + " } "
    return text


@settings(max_examples=5, deadline=None)
@given(cases=st.lists(st.tuples(entry_lists, corruptions), min_size=5, max_size=25))
def test_strict_parser_matches_python_reference(spark, cases):
    from mobiflow.functions.visitor_maps import parse_visitor_map

    texts = [_render(e, how) for e, how in cases]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", F.map_entries(parse_visitor_map(F.col("t"))).alias("m"))
    got = {r["i"]: r["m"] for r in parsed.collect()}
    for i, text in enumerate(texts):
        want = _python_accepts(text)
        assert (got[i] is None) == (want is None), text
        if want is not None:
            assert [(e["key"], e["value"]) for e in got[i]] == want, text


def test_strict_maps_of_any_length_and_spelling(spark):
    from mobiflow.functions.visitor_maps import is_malformed, parse_visitor_map

    long_map = "{" + ",".join(f'"{i:012d}":{i}' for i in range(200_000)) + "}"
    good = {'{"CA: 1":4}': 1, '{"\\u0043A":4, "b" : 5}': 2, " {} ": 0, '{"a":1,"a":1}': 2, long_map: 200_000}
    bad = ['{"a":1,}', "{'a':1}", '{"a":4.0}', '{"a":01}', '{"a":1} x', '{"a":1', '{"a":null}', '{"a":"1"}', long_map[:-1], ""]
    df = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    rows = df.select("t", F.size(F.map_keys(parse_visitor_map("t"))).alias("n"), is_malformed("t").alias("bad")).collect()
    assert {r["t"]: r["n"] for r in rows if r["bad"] is False and r["t"] is not None} == good
    assert [r["t"] for r in rows if r["bad"]] == bad
