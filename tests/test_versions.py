"""Versions of the published lookup: building the next one and translating old codes; all places and codes are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import decisions, inputs, listings, lookup
from townstamp.operators import published
from townstamp.plans.next_version import publish_next_version
from townstamp.sources.snapshots import list_versions, read_snapshot
from townstamp.sources.tables import ADJACENCY_SCHEMA, OFFICIAL_SCHEMA, PUBLISHED_SCHEMA


def _versions(spark, versions):
    out = spark.createDataFrame([], PUBLISHED_SCHEMA)
    for number, rows in versions.items():
        made = lookup(spark, rows).withColumn("version", F.lit(number).cast("long")).withColumn("published_at", F.lit(dt.datetime(2025, number, 1)))
        out = out.unionByName(made)
    return out


def _reed(name, code, *rest):
    return ("QA", "76001", "REED", name, code, *rest)


def test_old_codes_translate_to_where_their_names_went(spark):
    history = _versions(spark, {
        1: [_reed("A", "01"), _reed("B", "01"), _reed("C", "01"), _reed("D", "02"), _reed("E", "03"), _reed("E", "04"), _reed("F", "05"), _reed("F", "05")],
        3: [_reed("A", "01"), _reed("B", "11"), _reed("C", "12"), _reed("D", None), _reed("F", "05"), _reed("F", None)],
    })
    combos = spark.createDataFrame(
        [("QA", "76001", "B", 5), ("QA", "76001", "C", 5), ("QA", "76001", "D", 9)], "stateabbr string, countyfipscode string, citynamenorm string, listings long"
    )
    got = {tuple(r) for r in published.translate_place_codes(history, combos).collect()}
    assert got == {
        (1, "QA", "01", "01", 1, 0, False), (1, "QA", "01", "11", 1, 5, True), (1, "QA", "01", "12", 1, 5, False),
        (1, "QA", "02", None, 1, 9, False), (1, "QA", "05", "05", 1, 0, True),
    }
    assert published.translate_place_codes(history.limit(0), combos).count() == 0
