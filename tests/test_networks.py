"""Graph jobs and approximate aggregates against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from compare import run_sql
from mobiflow.operators import graph, gravity
from mobiflow.plans import analytics, analytics_sql, flows_sql, metro_sql, network


def _power_pagerank(edges: pd.DataFrame, d=0.85):
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges.itertuples(index=False):
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0.0, r).sum()
        nxt = (1 - d) / n + d * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) + spread / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_iteration(spark):
    # A small made-up graph with a self-loop, a dangling node and a source-only node.
    rows = [("a", "b", 2.0), ("b", "a", 1.0), ("b", "c", 3.0), ("c", "c", 1.0), ("d", "a", 1.0), ("a", "e", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r["node"]: r["score"] for r in graph.pagerank(edges).collect()}
    want = _power_pagerank(pd.DataFrame(rows, columns=["src", "dst", "weight"]))
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_flow_pagerank_on_tables(spark, small_dir):
    got = {r["cbg"]: r["score"] for r in network.flow_pagerank(spark, small_dir).collect()}
    home = run_sql(flows_sql.MONTHLY_HOME_FLOWS, small_dir)
    jan = home[home.month.astype(str).str.startswith("2019-01")]
    edges = jan.groupby(["origin_cbg", "poi_cbg"], as_index=False).visitor_count.sum()
    edges.columns = ["src", "dst", "weight"]
    want = _power_pagerank(edges)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark, small_dir):
    got = {r["cbg"]: (r["component"], r["size"]) for r in network.flow_components(spark, small_dir).collect()}
    intra = run_sql(metro_sql.INTRA_MSA_HOME_FLOWS, small_dir)
    jan = intra[intra.month.astype(str).str.startswith("2019-01")]
    want = _union_find(zip(jan.origin_cbg, jan.poi_cbg))
    assert got == want


def test_label_propagation_splits_weakly_linked_cliques(spark):
    # Two made-up cliques of four nodes joined by one weak edge.
    left, right = ["a1", "a2", "a3", "a4"], ["b1", "b2", "b3", "b4"]
    rows = [(u, v, 10.0) for group in (left, right) for u in group for v in group if u < v]
    rows.append(("a4", "b1", 1.0))
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r["node"]: r["community"] for r in graph.label_propagation(edges).collect()}
    assert len({got[n] for n in left}) == 1 and len({got[n] for n in right}) == 1
    assert got["a1"] != got["b1"]


def test_communities_cover_every_node(spark, small_dir):
    out = network.flow_communities(spark, small_dir).toPandas()
    home = run_sql(flows_sql.MONTHLY_HOME_FLOWS, small_dir)
    nodes = set(zip(home.month.astype(str), home.origin_cbg)) | set(zip(home.month.astype(str), home.poi_cbg))
    assert set(zip(out.month.astype(str), out.cbg)) == nodes
    sizes = out.groupby(["month", "community"]).cbg.count()
    for (month, community), n in sizes.items():
        assert (out[(out.month == month) & (out.community == community)]["size"] == n).all()
    assert out.internal_share.between(0, 1).all()


def test_gravity_recovers_known_coefficients(spark):
    rng = np.random.default_rng(7)
    n = 400
    lo, ld, lk = rng.normal(3, 1, n), rng.normal(2, 1, n), rng.normal(1, 0.5, n)
    y = 0.5 + 0.8 * lo + 0.3 * ld - 1.2 * lk
    pdf = pd.DataFrame(
        {
            "month": pd.to_datetime(["2019-01-01"] * n).date,
            "origin_size": np.exp(lo),
            "dest_size": np.exp(ld),
            "km": np.exp(lk),
            "visitor_count": np.exp(y),
        }
    )
    df = spark.createDataFrame(pdf)
    (fit,) = gravity.solve(spark, gravity.moment_sums(gravity.design(df))).collect()
    assert abs(fit["intercept"] - 0.5) < 1e-6
    assert abs(fit["beta_origin"] - 0.8) < 1e-6
    assert abs(fit["beta_dest"] - 0.3) < 1e-6
    assert abs(fit["beta_distance"] - 1.2) < 1e-6
    assert abs(fit["r2"] - 1.0) < 1e-9


def test_distinct_origins_estimate_within_bounds(spark, mid_dir):
    est = analytics.distinct_origins_approx(spark, mid_dir).toPandas()
    exact = run_sql(
        "SELECT month, poi_cbg, COUNT(DISTINCT origin_cbg) AS n FROM (" + flows_sql.MONTHLY_HOME_FLOWS + ") GROUP BY ALL",
        mid_dir,
    )
    est["month"] = est.month.astype(str)
    exact["month"] = exact.month.astype(str).str[:10]
    both = exact.merge(est, on=["month", "poi_cbg"], how="outer")
    assert both.notna().all().all()
    rel = (both.origins_est - both.n).abs() / both.n
    assert (rel <= 0.05).mean() >= 0.95 and (rel <= 0.15).all()


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    got = analytics.visitor_count_quantiles_approx(spark, mid_dir).toPandas()
    home = run_sql(flows_sql.MONTHLY_HOME_FLOWS, mid_dir)
    home["month"] = home.month.astype(str).str[:10]
    for r in got.itertuples():
        vals = np.sort(home[(home.month == str(r.month)) & (home.category == r.category)].visitor_count.to_numpy())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)


def test_heavy_origins_exact_shares(spark, mid_dir):
    got = analytics.heavy_origins_approx(spark, mid_dir).toPandas()
    out = run_sql(analytics_sql.ORIGIN_OUTFLOW, mid_dir)
    out["month"] = out.month.astype(str).str[:10]
    out["share"] = out.total / out.groupby("month").total.transform("sum")
    heavy = out[out.share >= 0.001]
    got["month"] = got.month.astype(str)
    merged = heavy.merge(got, on=["month", "origin_cbg"], how="outer")
    assert merged.share_est.notna().all() and merged.share.notna().all()
    assert (merged.share_est - merged.share).abs().max() < 1e-4


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 77) % 201 as src", "((id + 1) * 77) % 201 as dst")
    rows = graph.connected_components(chain).collect()
    assert {(row.component, row["size"]) for row in rows} == {(0, 201)}


def test_edges_without_weight_pass_nothing_on(spark):
    edges = spark.createDataFrame([("a", "b", 0.0), ("b", "a", 2.0)], "src string, dst string, weight double")
    scores = {r["node"]: r["score"] for r in graph.pagerank(edges).collect()}
    assert scores["a"] > scores["b"] and abs(sum(scores.values()) - 1) < 1e-9
    assert graph.label_propagation(edges.where("weight = 0")).count() == 2


def test_label_propagation_reads_edges_once_and_reports_internal_share(spark):
    rows = [("a", "b", 6), ("b", "a", 4), ("a", "a", 5), ("c", "d", 20), ("d", "e", 20), ("c", "e", 20), ("b", "c", 2)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    edges = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "src string, dst string, weight long")
    got = {r["node"]: r["internal_share"] for r in graph.label_propagation(edges).collect()}
    assert got == {"a": 1.0, "b": 10 / 12, "c": 40 / 42, "d": 1.0, "e": 1.0}
    assert read.value == len(rows)
