"""Declared schemas and readers for the seven input tables.

Identifiers (county codes, place codes, zip codes) are text so leading zeros
survive; nothing is ever type-inferred.  Parquet is the default format; a path
ending in ``.csv`` is read as CSV with a header and the same schema, with
leading and trailing spaces kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("stateorprovince", S),
        T.StructField("countyfipscode", S),
        T.StructField("countyname", S),
        T.StructField("postalcity", S),
        T.StructField("postalcode", S),
        T.StructField("propertytype", S),
        T.StructField("standardstatus", S),
        T.StructField("listprice", T.LongType()),
        T.StructField("listingsourcebusinesspartner", S),
        T.StructField("isdeleted", T.BooleanType()),
        T.StructField("oeyn", T.BooleanType()),
        T.StructField("serviceareayn", T.BooleanType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# The seed lookup as delivered; its undocumented flag column is not read.
SEED_LOOKUP_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ("stateabbr", "county", "countyfipscode", "cityname", "citycode", "citydisplayname")]
)

OFFICIAL_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ("stateabbr", "countyfipscode", "county", "cityname", "citycode")]
)

CENSUS_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ("geoid", "stateabbr", "countyfipscode", "municipalityname", "sourcevintage")]
)

ADJACENCY_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in ("countyname", "countyfipscode", "neighborname", "neighborfipscode")]
)

DECISIONS_SCHEMA = T.StructType(
    [T.StructField("decision_id", T.LongType())]
    + [
        T.StructField(c, S)
        for c in (
            "kind",
            "stateabbr",
            "countyfipscode",
            "cityname",
            "citycode",
            "newcitycode",
            "targetname",
            "displayname",
            "reason",
        )
    ]
    + [T.StructField("decided_at", T.TimestampType())]
)

# The working lookup: one row per spelling of a place in a county.
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField(c, S)
        for c in (
            "stateabbr",
            "countyfipscode",
            "county",
            "cityname",
            "citynamenorm",
            "citycode",
            "citydisplayname",
            "notes",
            "match_rule",
        )
    ]
)
LOOKUP_COLUMNS = [f.name for f in LOOKUP_SCHEMA.fields]

# Every version published so far, one row per lookup row and version.
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("published_at", T.TimestampType()), *LOOKUP_SCHEMA.fields]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one table with a declared schema (Parquet, or CSV by extension)."""
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Locations of the seven input tables."""

    listings: str
    place_lookup: str
    official_places: str
    census_places: str
    county_adjacency: str
    curation_decisions: str
    published_lookups: str

    @classmethod
    def from_dir(cls, folder: str, suffix: str = ".parquet") -> "Inputs":
        folder = folder.rstrip("/")
        names = (
            "listings",
            "place_lookup",
            "official_places",
            "census_places",
            "county_adjacency",
            "curation_decisions",
            "published_lookups",
        )
        return cls(*(f"{folder}/{n}{suffix}" for n in names))


def read_listings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.listings, LISTINGS_SCHEMA)


def read_seed_lookup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.place_lookup, SEED_LOOKUP_SCHEMA)


def read_official(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.official_places, OFFICIAL_SCHEMA)


def read_census(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.census_places, CENSUS_SCHEMA)


def read_adjacency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.county_adjacency, ADJACENCY_SCHEMA)


def read_decisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.curation_decisions, DECISIONS_SCHEMA)


def read_published(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_table(spark, inputs.published_lookups, PUBLISHED_SCHEMA)
