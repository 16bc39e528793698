"""Minting and human decisions on hand-built lookups; states, counties, places and codes are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import decisions
from townstamp.operators.sequence import number_in_order
from townstamp.sources.tables import ADJACENCY_SCHEMA, CENSUS_SCHEMA
from townstamp.operators.census import parse_municipalities


def _by_key(df):
    return {(r.countyfipscode, r.citynamenorm): r for r in df.collect()}


def test_number_in_order_matches_global_row_number(spark):
    from pyspark.sql import Window

    rows = [(s, f"{n:03d}") for s in ("QA", "QB", "QC", "QD") for n in range(0, 50, 3)] + [(None, "X")]
    df = spark.createDataFrame(rows, "s string, n string").repartition(5)
    got = {(r.s, r.n): r.seq for r in number_in_order(df, F.col("s"), [F.col("n")]).collect()}
    w = Window.orderBy(F.col("s").asc_nulls_first(), "n")
    want = {(r.s, r.n): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_top_k_per_group_matches_one_window(spark):
    from pyspark.sql import Window

    from townstamp.operators.sequence import top_k_per_group

    # one dominant group plus small ones, with ties in the count
    rows = [("BIG", f"n{i:04d}", i % 37) for i in range(3000)] + [("S", f"m{i}", i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, name string, cnt long")
    order = [F.desc("cnt"), F.asc("name")]
    got = {(r.g, r["rank"]): r.name for r in top_k_per_group(df, ["g"], order, 10, F.xxhash64("name")).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r.g, r.rk): r.name for r in df.withColumn("rk", F.row_number().over(w)).where("rk <= 10").collect()}
    assert got == want
