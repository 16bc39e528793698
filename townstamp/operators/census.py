"""Census municipality jobs: parse names, find township/borough duals, worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import census_key

# A district row ("District 2, Elm city") is an election district, not a municipality.
DISTRICT_PATTERN = "^District [0-9]+,"


def parse_municipalities(census: DataFrame, keep_name: bool = False) -> DataFrame:
    """Split ``municipalityname`` into upper-case base name and type; drop districts.

    The type is the last space-separated word; the base name is the rest with
    hyphens turned into spaces and other punctuation kept.
    """
    name = F.col("municipalityname")
    cols = [
        "geoid",
        "stateabbr",
        "countyfipscode",
        F.translate(F.upper(F.regexp_extract(name, "^(.*) [^ ]*$", 1)), "-", " ").alias("basename"),
        F.upper(F.regexp_extract(name, "([^ ]*)$", 1)).alias("municipalitytype"),
        "sourcevintage",
    ]
    if keep_name:
        cols.append("municipalityname")
    return census.where(~name.rlike(DISTRICT_PATTERN)).select(*cols)


def dual_names(parsed: DataFrame) -> DataFrame:
    """(state, county, k5) that the census lists as a township and as a borough or city."""
    t = F.col("municipalitytype")
    return (
        parsed.groupBy("stateabbr", "countyfipscode", census_key("basename").alias("k5"))
        .agg(
            F.max(t == "TOWNSHIP").alias("has_township"),
            F.max(t.isin("BOROUGH", "CITY")).alias("has_borough"),
        )
        .where(F.col("has_township") & F.col("has_borough"))
        .select("stateabbr", "countyfipscode", "k5")
    )


def dual_type_worklist(parsed: DataFrame) -> DataFrame:
    """Base names with several municipality types in one county, types joined with ' + '.

    A group is one name in one county, so its type list is a handful of words.
    """
    return (
        parsed.groupBy("stateabbr", "countyfipscode", "basename")
        .agg(
            F.count_distinct("municipalitytype").alias("n_types"),
            F.array_join(F.sort_array(F.collect_list("municipalitytype")), " + ").alias("types"),
        )
        .where(F.col("n_types") > 1)
        .select("stateabbr", "countyfipscode", "basename", "types")
        .orderBy("stateabbr", "basename")
    )


def census_names(lookup: DataFrame, parsed: DataFrame) -> DataFrame:
    """The census comparison key of every lookup name and census base name."""
    lk = lookup.select(F.lit("lookup").alias("source"), F.col("citynamenorm").alias("name")).distinct()
    cz = parsed.select(F.lit("census").alias("source"), F.col("basename").alias("name")).distinct()
    return lk.unionByName(cz).withColumn("k5", census_key("name"))


# -- reference SQL (DuckDB) ---------------------------------------------------------
PARSE_MUNICIPALITIES_SQL = """
SELECT geoid, stateabbr, countyfipscode,
       replace(upper(regexp_extract(municipalityname, '^(.*) [^ ]*$', 1)), '-', ' ') AS basename,
       upper(regexp_extract(municipalityname, '([^ ]*)$', 1)) AS municipalitytype,
       sourcevintage
FROM census_places
WHERE NOT regexp_matches(municipalityname, '^District [0-9]+,')
"""

DUAL_TYPE_WORKLIST_SQL = f"""
SELECT stateabbr, countyfipscode, basename,
       string_agg(municipalitytype, ' + ' ORDER BY municipalitytype) AS types
FROM ({PARSE_MUNICIPALITIES_SQL}) p
GROUP BY 1, 2, 3 HAVING count(DISTINCT municipalitytype) > 1
ORDER BY stateabbr, basename
"""

LOAD_CENSUS_SQL = "SELECT geoid, stateabbr, countyfipscode, municipalityname, sourcevintage FROM census_places"


def _census_names_sql() -> str:
    from townstamp.functions.keys import K5_SQL, k_sql
    from townstamp.operators.matching import LOAD_PLACE_LOOKUP_SQL

    return f"""
SELECT source, name, {k_sql(K5_SQL, "name")} AS k5 FROM (
  SELECT DISTINCT 'lookup' AS source, citynamenorm AS name FROM ({LOAD_PLACE_LOOKUP_SQL}) l
  UNION ALL
  SELECT DISTINCT 'census' AS source, basename AS name FROM ({PARSE_MUNICIPALITIES_SQL}) p
) n
"""


CENSUS_NAMES_SQL = _census_names_sql()
