"""Name keys on hand-written vectors, including odd characters."""

from __future__ import annotations

from pyspark.sql import functions as F

from townstamp.functions.keys import census_key, clean_key, fold_key, loose_key, variant_key

# input, k1, k2, k3, k4
VECTORS = [
    (" saint  Ann, ", "SAINT ANN", "ST ANN", "STANN", "STANN"),
    ("Mount Elm Township", "MOUNT ELM TOWNSHIP", "MT ELM", "MTELMTWP", "MTELM"),
    ("Elm Hgts", "ELM HGTS", "ELM HGTS", "ELMHGTS", "ELMHTS"),
    ("Mc Elm", "MC ELM", "MC ELM", "MCELM", "MCELM"),
    ("Elm-Dale", "ELMDALE", "ELMDALE", "ELMDALE", "ELMDALE"),
    ("Fairmount Park", "FAIRMOUNT PARK", "FAIRMT PARK", "FAIRMTPARK", "FAIRMTPARK"),
    ("Rocky Mount Twp", "ROCKY MOUNT TWP", "ROCKY MT", "ROCKYMTTWP", "ROCKYMT"),
    ("123 Elm", " ELM", " ELM", "ELM", "ELM"),
    ("123", "", "", "", ""),
    ("straße", "STRASSE", "STRASSE", "STRASSE", "STRASSE"),
    ("ÉTANG\tFALLS", "TANGFALLS", "TANGFALLS", "TANGFALLS", "TANGFALLS"),
    ("ＦＵＬＬ width", " WIDTH", " WIDTH", "WIDTH", "WIDTH"),
    ("HOLT\u00a0CROSSING", "HOLTCROSSING", "HOLTCROSSING", "HOLTCROSSING", "HOLTCROSSING"),
    ("Elm Borough", "ELM BOROUGH", "ELM", "ELMBORO", "ELM"),
]


def test_key_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], ["s"])
    k1 = clean_key("s")
    out = df.select("s", k1.alias("k1"), fold_key(k1).alias("k2"), variant_key(k1).alias("k3"), loose_key(k1).alias("k4"))
    got = {r.s: (r.k1, r.k2, r.k3, r.k4) for r in out.collect()}
    for s, *want in VECTORS:
        assert got[s] == tuple(want), s


def test_census_key_folds_both_sides(spark):
    df = spark.createDataFrame([("MOUNT ELM",), ("MT ELM TWP",), ("ST. ELM",), ("SAINT ELM",)], ["n"])
    got = [r.k for r in df.select(census_key("n").alias("k")).collect()]
    assert got == ["MTELM", "MTELM", "STELM", "STELM"]


def test_clean_key_is_case_blind_and_nearly_idempotent(spark):
    df = spark.createDataFrame([("elm,  park",), ("ELM PARK",), ("Elm Park.",)], ["s"])
    keys = {r.k for r in df.select(clean_key("s").alias("k")).collect()}
    assert keys == {"ELM PARK"}
    twice = df.select(clean_key(clean_key("s")).alias("k")).collect()
    assert {r.k for r in twice} == keys


def test_keys_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("x",)], ["s"]).select(loose_key(clean_key(F.col("s"))).alias("k"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
