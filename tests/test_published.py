"""Reports over published lookup versions, on made-up places."""

from __future__ import annotations

import datetime as dt

from tests.helpers import lookup
from townstamp.operators import published
from townstamp.sources.tables import OFFICIAL_SCHEMA

COMBOS = "stateabbr string, countyfipscode string, citynamenorm string, listings bigint"


def _version(df, number):
    from pyspark.sql import functions as F

    return df.withColumn("version", F.lit(number).cast("long")).withColumn("published_at", F.lit(dt.datetime(2026, number, 1)))


def test_coverage_trend_judges_each_version_alone(spark):
    combos = spark.createDataFrame(
        [("QA", "76001", "LODE", 5), ("QA", "76001", "VEIN", 3), ("QB", "77011", "FLINT", 2), (None, "77011", "FLINT", 1)], COMBOS
    )
    one = _version(lookup(spark, [("QA", "76001", "REED", "LODE", "3200"), ("QA", "76001", "REED", "VEIN", None)]), 1)
    four = _version(lookup(spark, [
        ("QA", "76001", "REED", "LODE", "3200"), ("QA", "76001", "REED", "LODE", "3201"),   # two codes resolve nothing
        ("QA", "76001", "REED", "VEIN", "3202"), ("QA", "76001", "REED", "VEIN", "3202"), ("QB", "77011", "FERN", "FLINT", "L0001"),
    ]), 4)
    got = {(r.version, r.stateabbr): (r.total, r.resolved, r.share, r.gained) for r in published.coverage_trend(combos, one.unionByName(four)).collect()}
    assert got == {
        (1, "QA"): (8, 5, 5 / 8, None), (1, "QB"): (2, 0, 0.0, None), (1, None): (1, 0, 0.0, None),
        (4, "QA"): (8, 3, 3 / 8, -2), (4, "QB"): (2, 2, 1.0, 2), (4, None): (1, 0, 0.0, 0),
    }
    assert published.coverage_trend(combos, one.limit(0)).count() == 0
