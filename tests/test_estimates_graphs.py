"""Estimates against exact counts, samples, and components against a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from townstamp.functions.keys import loose_key
from townstamp.operators import approx, graph
from townstamp.plans.pipeline import Pipeline
from townstamp.sources.tables import Inputs
from townstamp.sources.workspace import materialize


def _pipeline(spark, folder):
    return Pipeline(spark, Inputs.from_dir(folder))


def test_price_quantiles_rank_error(spark, sf001):
    p = _pipeline(spark, sf001)
    q = approx.price_quantiles_per_place(p.stamped_in_scope)
    prices = defaultdict(list)
    for r in p.stamped_in_scope.where(F.col("citycode").isNotNull() & F.col("listprice").isNotNull()).select(
        "stateorprovince", "citycode", "listprice"
    ).collect():
        prices[(r.stateorprovince, r.citycode)].append(r.listprice)
    for r in q.collect():
        vals = sorted(prices[(r.stateabbr, r.citycode)])
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for value, frac in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = vals.index(value) + 1
            hi = n - vals[::-1].index(value)
            assert lo - tol <= frac * n <= hi + tol


def test_sample_per_group_is_bounded_distinct_and_repeatable(spark):
    rows = [(g, i, f"name{i}") for g in ("A", "B", None) for i in range(40 if g == "A" else 3)]
    df = spark.createDataFrame([(g, i + (1000 if g == "B" else 0) + (2000 if g is None else 0), n) for g, i, n in rows],
                               "grp string, listing_id bigint, postalcity string")
    s1 = approx.sample_per_group(df, ["grp"], 5, seed=7).collect()
    s2 = approx.sample_per_group(df, ["grp"], 5, seed=7).collect()
    s3 = approx.sample_per_group(df, ["grp"], 5, seed=8).collect()
    by = defaultdict(list)
    for r in s1:
        by[r.grp].append(r.listing_id)
    assert {k: len(v) for k, v in by.items()} == {"A": 5, "B": 3, None: 3}
    assert all(len(set(v)) == len(v) for v in by.values())
    assert {r.group_size for r in s1 if r.grp == "A"} == {40}
    assert sorted(r.listing_id for r in s1) == sorted(r.listing_id for r in s2)
    assert sorted(r.listing_id for r in s1) != sorted(r.listing_id for r in s3)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_place_merge_clusters_match_brute_force(spark, sf001):
    p = _pipeline(spark, sf001)
    def ck(df, r):
        return materialize(df, p.path(f"test_clusters_{r:+05d}"), resume=False)

    got = {(r.stateabbr, r.countyfipscode, r.citynamenorm): r.cluster for r in graph.place_merge_clusters(p.rebuilt, ck).collect()}
    rows = p.rebuilt.select("stateabbr", "countyfipscode", "citynamenorm", "citycode",
                            loose_key("citynamenorm").alias("k")).collect()
    keys = {(r.stateabbr, r.countyfipscode, r.citynamenorm) for r in rows}
    hubs = defaultdict(set)
    for r in rows:
        key = (r.stateabbr, r.countyfipscode, r.citynamenorm)
        if r.citycode is not None:
            hubs[("code", r.stateabbr, r.citycode)].add(key)
        if r.k:
            hubs[("loose", r.stateabbr, r.countyfipscode, r.k)].add(key)
    edges = [(a, b) for members in hubs.values() for a in members for b in members]
    find = _union_find(keys, edges)
    comp = defaultdict(list)
    for k in keys:
        comp[find(k)].append(k)
    for members in comp.values():
        label = min(f"{c}|{n}" for _, c, n in members)
        for m in members:
            assert got[m] == label
    assert any(len(m) > 1 for m in comp.values())


def test_adjacent_components_chain(spark, tmp_folder):
    from tests.helpers import lookup
    from townstamp.sources.tables import ADJACENCY_SCHEMA

    lk = lookup(spark, [
        ("PA", "00001", "A", "ELM", "0100"),
        ("PA", "00002", "B", "ELM", "0100"),
        ("PA", "00003", "C", "ELM", "0200"),
        ("PA", "00009", "D", "ELM", None),
    ])
    combos = spark.createDataFrame([], "stateabbr string, countyfipscode string, citynamenorm string, listings bigint")
    adj = spark.createDataFrame([("A", "00001", "B", "00002"), ("B", "00002", "C", "00003")], ADJACENCY_SCHEMA)
    def ck(df, r):
        return materialize(df, f"{tmp_folder}/r{r:+05d}", resume=False)

    got = {r.countyfipscode: (r.component, r.size, r.codes) for r in graph.adjacent_name_components(lk, combos, adj, ck).collect()}
    assert got == {"00001": ("00001", 3, 2), "00002": ("00001", 3, 2), "00003": ("00001", 3, 2), "00009": ("00009", 1, 0)}


def test_components_on_a_long_chain(spark, tmp_folder):
    from townstamp.operators.graph import connected_components

    # a path 0-1-...-11 written in scrambled order, plus a separate pair 20-21
    ids = [f"{i:02d}" for i in list(range(12)) + [20, 21]]
    pairs = [(f"{i:02d}", f"{i + 1:02d}") for i in range(11)] + [("21", "20")]
    pairs = pairs[5:] + pairs[:5]
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(pairs, "src string, dst string")
    rounds = []

    def ck(df, r):
        rounds.append(r)
        return materialize(df, f"{tmp_folder}/c{r:+05d}", resume=False)

    got = {r.id: r.component for r in connected_components(vertices, edges, ck).collect()}
    assert got == {**{f"{i:02d}": "00" for i in range(12)}, "20": "20", "21": "20"}
    assert max(rounds) < 11
