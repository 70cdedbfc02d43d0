"""Places under several ids, frequent items and dense cities, against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

from mobiflow.operators import access
from mobiflow.operators.frequent import frequent_items, trimmed


def _km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_frequent_items_keep_their_bound(spark):
    rng = random.Random(5)
    rows = [("m", f"i{int(rng.paretovariate(0.7))}", rng.randint(0, 9)) for _ in range(20_000)] + [("m", None, 5), ("n", "only", 3)]
    exact = Counter()
    for group, item, weight in rows:
        if item:
            exact[group, item] += weight
    total = sum(weight for (group, _), weight in exact.items() if group == "m")
    found = frequent_items(spark.createDataFrame(rows, "g string, i string, w long").repartition(5), "g", "i", "w", 0.01, 0.002)
    shares = {(r["g"], r["i"]): r["share_est"] for r in found.collect()}
    assert shares.pop(("n", "only")) == 1
    assert {key for key, weight in exact.items() if key[0] == "m" and weight >= 0.01 * total} <= set(shares)
    for key, share in shares.items():
        assert exact[key] / total - 0.002 <= share <= exact[key] / total + 1e-12 and exact[key] >= 0.008 * total


def test_trimming_loses_a_bounded_weight():
    import pandas as pd

    left, lost = trimmed(pd.Series({"a": 10, "b": 6, "c": 3, "d": 3}), 2)
    assert left.to_dict() == {"a": 7, "b": 3} and lost == 3


def test_dense_city_compares_few_pairs(spark):
    rng = random.Random(2)
    homes = [(str(k), -86.5 + rng.uniform(-0.2, 0.2), 32.5 + rng.uniform(-0.2, 0.2)) for k in range(60)]
    shops = [(-86.5 + rng.uniform(-0.25, 0.25), 32.5 + rng.uniform(-0.25, 0.25)) for _ in range(4000)]
    centroids = spark.createDataFrame(homes, "GEOID string, x double, y double")
    places = spark.createDataFrame([("Shop", *shop) for shop in shops], "category string, x double, y double")
    spots = places.selectExpr("category", "x as place_x", "y as place_y", "1L as listings")
    compared, _ = access.candidate_places(centroids.selectExpr("*", "'Shop' as category"), spots, 25.0, 25.0)
    assert compared.count() < 0.1 * len(homes) * len(shops)
    for geoid, _, nearest, near in access.nearest_places(centroids, places, ["Shop"], 25.0).collect():
        apart = [_km(homes[int(geoid)][1:], shop) for shop in shops]
        assert abs(nearest - min(apart)) < 1e-9 and near == sum(km <= 25 for km in apart)


def test_first_search_sends_no_side_to_every_executor(spark):
    homes = spark.range(50).selectExpr("cast(id as string) GEOID", "'Shop' category", "-86.5 + id / 100 x", "32.5D y")
    spots = homes.selectExpr("category", "x + 0.01 place_x", "y place_y", "1L listings")
    compared, _ = access.candidate_places(homes, spots, 25.0, 25.0)
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString()


def test_repeated_search_sends_no_side_to_every_executor(spark):
    homes = spark.range(50).selectExpr("cast(id as string) GEOID", "'Shop' category", "-86.5 + id / 100 x", "32.5D y")
    spots = homes.selectExpr("category", "x + 0.9 place_x", "y place_y", "1L listings")
    compared, added = access.candidate_places(homes, spots, 100.0, None)
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString() and added.isEmpty()
    assert {row["GEOID"] for row in compared.collect()} == {str(k) for k in range(50)}


def test_search_is_one_chain_of_joins(spark):
    homes = spark.range(50).selectExpr("cast(id as string) GEOID", "'Shop' category", "-86.5 + id / 100 x", "32.5D y")
    spots = homes.selectExpr("category", "x + 0.01 place_x", "y place_y", "2L listings")
    found = access._found_within(homes, spots, 100.0, 100.0)
    assert found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") <= 5
    assert {row["near"] for row in found.collect()} == {100}


def test_large_tables_are_not_sent_by_the_driver(spark):
    from mobiflow.operators.joins import sized_broadcast

    def is_sent(rows):
        return "broadcast" in sized_broadcast(spark.range(rows))._jdf.queryExecution().analyzed().toString()

    assert is_sent(1000) and not is_sent(300_000)
