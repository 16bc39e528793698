"""Ambiguous names, misplaced listings and inventories over time; all places, codes and listings are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import listings, lookup
from townstamp.operators import history, listings as feed, reports
from townstamp.sources.tables import ADJACENCY_SCHEMA, OFFICIAL_SCHEMA

COMBOS = "stateabbr string, countyfipscode string, citynamenorm string, listings bigint"


def test_ties_keep_one_version_whatever_the_columns(spark):
    rows = listings(spark, [{"listing_id": i % 20, "postalcity": f"TOWN {i}", "listprice": i * 7 % 11} for i in range(200)])
    whole = {(r.listing_id, r.postalcity) for r in feed.current_listings(rows).collect()}
    assert whole == {tuple(r) for r in feed.current_listings(rows.repartition(3), ["listing_id", "postalcity"]).collect()} and len(whole) == 20


def test_codes_over_time_follow_arrivals_and_publications(spark):
    from pyspark.sql import functions as F

    def version(number, month, rows):
        made = lookup(spark, [("QA", "76001", "REED", *row) for row in rows])
        return made.withColumn("version", F.lit(number).cast("long")).withColumn("published_at", F.lit(dt.datetime(2026, month, 1)))

    published = version(1, 1, [("LODE", "01"), ("VEIN", "02")]).unionByName(version(3, 3, [("LODE", "01"), ("VEIN", "05")])).unionByName(
        version(2, 4, [("LODE", "99")])  # came out after a greater one, so it was never in force
    )

    def at(month, arrived, city, **of):
        return {"listing_id": 1, "modified_at": dt.datetime(2026, month, 2), "ingested_at": dt.datetime(2026, arrived, 5), "postalcity": city, **of}

    rows = [at(1, 1, "lode"), at(2, 2, "Lode,"), at(3, 6, "nowhere"), at(5, 5, "vein"), at(7, 7, "elsewhere"), at(8, 8, "Vein")]
    rows += [at(1, 1, "Vein", listing_id=2), at(1, 1, "Lode", listing_id=3, stateorprovince="QB")]
    got = {(r.listing_id, r.citycode, r.valid_from, r.valid_to) for r in
           history.place_code_history(listings(spark, rows + rows[:2]), history.code_periods(published)).collect()}
    day = lambda month, d=5: dt.datetime(2026, month, d)
    assert got == {
        (1, "01", day(1), day(5)), (1, "05", day(5), day(7)), (1, "05", day(8), None), (2, "02", day(1), day(3, 1)), (2, "05", day(3, 1), None),
    }


def test_suggestions_for_every_beginning(spark):
    lk = lookup(spark, [("QA", "1", "REED", " ELM PARK", "01"), ("QA", "1", "REED", "ELMS", "01"), ("QA", "1", "REED", "ELK", "02"), ("QB", "1", "REED", "ELK", "02"), ("QB", "1", "REED", "FIR", None)])
    sizes = spark.createDataFrame([("QA", "01", 5), ("QB", "02", 5)], "stateabbr string, citycode string, listings long")
    got = {}
    for r in reports.dropdown_suggestions(lk, reports.place_directory(lk), sizes, places=2).orderBy("prefix", "position").collect():
        got.setdefault(r.prefix, []).append((r.position, r.stateabbr, r.citycode, r.listings))
    elm, qb, qa = ("QA", "01", 5), ("QB", "02", 5), ("QA", "02", 0)
    assert got == {
        **{p: [(1, *elm), (2, *qb)] for p in ("E", "EL")}, "ELK": [(1, *qb), (2, *qa)],
        **{p: [(1, *elm)] for p in ("ELM", "ELMS", "ELM P", "ELM PA", "ELM PAR", "ELM PARK")},
    }
