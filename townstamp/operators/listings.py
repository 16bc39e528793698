"""Jobs over the listing feed: current versions, scope, observed names, feed quality.

The feed is the one table that grows with listing volume.  Every job here is
a single hash-partitioned aggregate with map-side partial aggregation, so a
hot (state, county, city) combination is pre-combined on each executor before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import K1_SQL, K2_SQL, K3_SQL, K4_SQL, clean_key, k_sql
from townstamp.sources.tables import LISTING_COLUMNS


VALUE_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("listing_id", "modified_at", "ingested_at")]


def version_order() -> list[Column]:
    """What makes one version of a listing later than another, greatest last.

    A hash of the other columns settles ties of both timestamps, so that every
    job keeps the same version, whichever columns it carries.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in VALUE_COLUMNS])
    return [F.col("modified_at"), F.col("ingested_at"), F.unhex(F.md5(text)).alias("tie")]  # sorts like the text, in half the room


def latest_versions(listings: DataFrame, by: list[Column | str], columns: list[str]) -> DataFrame:
    """The latest version for each value of ``by``, with the ``columns`` asked for; exact repeats count once.

    One aggregate keeps the greatest struct, led by the version order, so the
    result depends neither on arrival order nor on batches, and tasks combine
    the versions they hold before the shuffle.
    """
    keys = listings.select(*by).columns
    held = {c: c if c in ("modified_at", "ingested_at") else f"of_{c}" for c in columns}  # the order has the timestamps
    others = [F.col(c).alias(of) for c, of in held.items() if of != c]
    latest = listings.groupBy(*by).agg(F.max(F.struct(*version_order(), *others)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{of}").alias(c) for c, of in held.items()])


def current_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each listing: greatest ``modified_at``, then ``ingested_at``; all or some of its columns."""
    return latest_versions(listings, ["listing_id"], [c for c in columns or LISTING_COLUMNS if c != "listing_id"])


@dataclass(frozen=True)
class Scope:
    """Which current listings count for place resolution."""

    property_type: str = "Residential"
    excluded_partners: tuple[str, ...] = field(default=("CAAR", "CVR", "WMB"))


DEFAULT_SCOPE = Scope()

SCOPE_COLUMNS = [
    "propertytype",
    "isdeleted",
    "oeyn",
    "listingsourcebusinesspartner",
    "serviceareayn",
    "postalcity",
    "countyfipscode",
]


def in_scope(scope: Scope = DEFAULT_SCOPE) -> Column:
    """Row condition of the scope (null flags count as false, a null partner drops)."""
    partner = F.col("listingsourcebusinesspartner")
    return (
        (F.col("propertytype") == F.lit(scope.property_type))
        & ~F.coalesce(F.col("isdeleted"), F.lit(False))
        & ~F.coalesce(F.col("oeyn"), F.lit(False))
        & partner.isNotNull()
        & ~partner.isin(*scope.excluded_partners)
        & F.col("serviceareayn").eqNullSafe(True)
        & F.col("postalcity").isNotNull()
        & (F.trim(F.col("postalcity")) != "")
        & F.col("countyfipscode").isNotNull()
    )


#: What the scope and the key of a listing are made of.
COMBO_COLUMNS = ["stateorprovince", *SCOPE_COLUMNS]


def scope_listings(current: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Current listings that count for place resolution, columns unchanged."""
    return current.where(in_scope(scope))


def months_since(first: str, ts: Column | str) -> Column:
    """Calendar months in UTC from the month of the date ``first`` (YYYY-MM-DD) to that of ``ts``."""
    day = utc_date(ts)
    return ((F.year(day) - int(first[:4])) * 12 + F.month(day) - int(first[5:7])).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def observed_combos(scoped: DataFrame) -> DataFrame:
    """In-scope listings per (state, county code, clean name)."""
    return scoped.groupBy(
        F.col("stateorprovince").alias("stateabbr"),
        "countyfipscode",
        clean_key("postalcity").alias("citynamenorm"),
    ).agg(F.count(F.lit(1)).alias("listings"))


def feed_quality_report(listings: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per feed partner: rows, exact repeats, extra versions, late rows, missing places.

    First collapses exact copies (one shuffle on the whole row, carrying the
    multiplicity), then aggregates per partner; the distinct listing count is
    a two-phase distinct aggregate, never a per-partner collection.
    """
    distinct_rows = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("mult"))
    late = F.col("ingested_at") > F.col("modified_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    k1 = clean_key("postalcity")
    no_city = F.col("postalcity").isNull() | (F.trim(k1) == "")
    return distinct_rows.groupBy(F.col("listingsourcebusinesspartner").alias("partner")).agg(
        F.sum("mult").alias("rows"),
        (F.sum("mult") - F.count(F.lit(1))).alias("repeated"),
        (F.count(F.lit(1)) - F.count_distinct("listing_id")).alias("extra_versions"),
        F.sum(F.when(late, F.col("mult")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("countyfipscode").isNull(), F.col("mult")).otherwise(0)).alias("no_county"),
        F.sum(F.when(no_city, F.col("mult")).otherwise(0)).alias("no_city"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------
_TIE = "md5(concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '~')" for c in VALUE_COLUMNS) + "))"

CURRENT_LISTINGS_SQL = f"""
SELECT {", ".join(LISTING_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY modified_at DESC, ingested_at DESC, {_TIE} DESC) AS rn
  FROM listings
) WHERE rn = 1
"""

SCOPE_CONDITIONS_SQL = """
propertytype = 'Residential'
  AND coalesce(isdeleted, false) = false
  AND coalesce(oeyn, false) = false
  AND listingsourcebusinesspartner IS NOT NULL
  AND listingsourcebusinesspartner NOT IN ('CAAR', 'CVR', 'WMB')
  AND serviceareayn IS TRUE
  AND postalcity IS NOT NULL AND trim(postalcity) <> ''
  AND countyfipscode IS NOT NULL
"""

SCOPE_LISTINGS_SQL = f"SELECT * FROM ({CURRENT_LISTINGS_SQL}) cur WHERE {SCOPE_CONDITIONS_SQL}"

OBSERVED_COMBOS_SQL = f"""
SELECT stateorprovince AS stateabbr, countyfipscode, {k_sql(K1_SQL, "postalcity")} AS citynamenorm,
       count(*) AS listings
FROM ({SCOPE_LISTINGS_SQL}) s
GROUP BY 1, 2, 3
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT {", ".join(LISTING_COLUMNS)}, count(*) AS mult FROM listings GROUP BY ALL
)
SELECT listingsourcebusinesspartner AS partner,
       sum(mult) AS rows,
       sum(mult) - count(*) AS repeated,
       count(*) - count(DISTINCT listing_id) AS extra_versions,
       sum(CASE WHEN ingested_at > modified_at + INTERVAL 24 HOUR THEN mult ELSE 0 END) AS late,
       sum(CASE WHEN countyfipscode IS NULL THEN mult ELSE 0 END) AS no_county,
       sum(CASE WHEN postalcity IS NULL OR trim({k_sql(K1_SQL, "postalcity")}) = '' THEN mult ELSE 0 END) AS no_city
FROM d GROUP BY 1
"""

CLEAN_NAMES_SQL = f"""
SELECT DISTINCT postalcity, {k_sql(K1_SQL, "postalcity")} AS k1 FROM listings WHERE postalcity IS NOT NULL
"""


def _names_sql(key: str, template: str) -> str:
    return f"""
SELECT postalcity, k1, {k_sql(template, "k1")} AS {key}
FROM (SELECT DISTINCT postalcity, {k_sql(K1_SQL, "postalcity")} AS k1 FROM listings WHERE postalcity IS NOT NULL) n
"""


FOLD_NAMES_SQL = _names_sql("k2", K2_SQL)
VARIANT_NAMES_SQL = _names_sql("k3", K3_SQL)
LOOSE_NAMES_SQL = _names_sql("k4", K4_SQL)
