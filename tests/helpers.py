"""Small hand-built tables for unit tests (all names and codes are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from townstamp.sources import tables as T
from townstamp.sources.tables import DECISIONS_SCHEMA, LISTING_COLUMNS, LISTINGS_SCHEMA, LOOKUP_SCHEMA


def lookup(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (state, county code, county, name, code[, label, notes, rule]); the clean key is the name."""
    full = []
    for r in rows:
        s, c, county, name, code, *rest = r
        label, notes, rule = (rest + [None, None, None])[:3]
        full.append((s, c, county, name, name, code, label, notes, rule))
    return spark.createDataFrame(full, LOOKUP_SCHEMA)


def decisions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    import datetime as dt

    base = dt.datetime(2026, 1, 1)
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                1000 + i,
                r["kind"],
                r.get("stateabbr"),
                r.get("countyfipscode"),
                r.get("cityname"),
                r.get("citycode"),
                r.get("newcitycode"),
                r.get("targetname"),
                r.get("displayname"),
                r.get("reason", "test"),
                r.get("decided_at", base + dt.timedelta(days=i)),
            )
        )
    return spark.createDataFrame(out, DECISIONS_SCHEMA)


def listings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Listing versions; what a row leaves out is that of a live, in-scope listing in the county REED of QA."""
    import datetime as dt

    usual = {
        "stateorprovince": "QA", "countyfipscode": "76001", "postalcity": "LODE", "propertytype": "Residential", "standardstatus": "Active",
        "listingsourcebusinesspartner": "HUB", "serviceareayn": True, "modified_at": dt.datetime(2026, 1, 10),
    }
    full = []
    for i, row in enumerate(rows):
        row = {"listing_id": i, **usual, **row}
        row.setdefault("ingested_at", row["modified_at"])
        full.append(tuple(row.get(c) for c in LISTING_COLUMNS))
    return spark.createDataFrame(full, LISTINGS_SCHEMA)


def inputs(spark: SparkSession, folder: str, **given: DataFrame) -> T.Inputs:
    """All input tables written under ``folder``: those given, and empty ones."""
    schemas = {
        "listings": LISTINGS_SCHEMA, "place_lookup": T.SEED_LOOKUP_SCHEMA, "official_places": T.OFFICIAL_SCHEMA,
        "census_places": T.CENSUS_SCHEMA, "county_adjacency": T.ADJACENCY_SCHEMA, "curation_decisions": DECISIONS_SCHEMA,
        "published_lookups": T.PUBLISHED_SCHEMA,
    }
    for name, schema in schemas.items():
        table = given.get(name)
        (spark.createDataFrame([], schema) if table is None else table).write.parquet(f"{folder}/{name}.parquet")
    return T.Inputs.from_dir(folder)
