"""Listings over time, rebuilt from all versions in the feed.

A version stands until the next one, so it is turned into events, one where it
begins to count and one where it ends, and running sums over few events give
every moment in between.  No listing is ever repeated for each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townstamp.functions.keys import clean_key
from townstamp.operators.listings import COMBO_COLUMNS, DEFAULT_SCOPE, Scope, in_scope, latest_versions, months_since
from townstamp.operators.matching import KEY, stamp
from townstamp.operators.published import name_codes

ORIGIN = "1970-01-01"


def place_inventory_history(listings: DataFrame, keys: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Active in-scope listings per place at the end of each month (UTC), from the feed's first to its last.

    ``listings``: all versions; ``keys``: the stamping table.  At a month's end
    a listing stands as its latest version modified before it.  Returns
    stateabbr, citycode, month (its first day), active; months with none are left out.
    """
    month = months_since(ORIGIN, "modified_at").alias("month")
    final = latest_versions(listings, ["listing_id", month], ["standardstatus", *COMBO_COLUMNS])
    ends = F.lead("month").over(Window.partitionBy("listing_id").orderBy("month"))
    standing = final.withColumn("ends", ends).where(in_scope(scope) & (F.col("standardstatus") == "Active"))
    coded = stamp(standing, keys).where(F.col("citycode").isNotNull())
    events = F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))
    changes = (
        coded.select(F.col("stateorprovince").alias("stateabbr"), "citycode", F.inline(events)).where(F.col("at").isNotNull())
        .groupBy("stateabbr", "citycode", "at").agg(F.sum("change").alias("change"))
    )
    # from here on a row per place and month with a change
    place = Window.partitionBy("stateabbr", "citycode").orderBy("at")
    last = listings.agg(F.max(months_since(ORIGIN, "modified_at")).alias("last")).first()[0]
    until = F.coalesce(F.lead("at").over(place) - 1, F.lit(last))
    levels = changes.select("stateabbr", "citycode", "at", until.alias("until"), F.sum("change").over(place).alias("active")).where("active > 0")
    return levels.select(
        "stateabbr", "citycode", F.explode(F.sequence("at", "until")).alias("months"), F.col("active").cast("long").alias("active")
    ).select("stateabbr", "citycode", F.add_months(F.lit(ORIGIN).cast("date"), F.col("months")).alias("month"), "active")


def code_periods(published: DataFrame) -> DataFrame:
    """When each name held which code: (KEY, citycode, since, until), until null where it still does.

    The lookup in force is the greatest version published so far.
    """
    dates = published.groupBy("version").agg(F.max("published_at").alias("since"))
    # a row per version: those that came out after a greater one were never in force
    by_date = Window.orderBy("since", "version")
    newest = dates.withColumn("newest", F.max("version").over(Window.orderBy("since"))).where("version = newest")
    in_force = newest.select("version", "since", F.lead("since").over(by_date).alias("until"))
    codes = name_codes(published.where("citynamenorm != ''"), "version").where("citycode IS NOT NULL").join(F.broadcast(in_force), "version")
    return _joined_up(codes, KEY, ["citycode"])


def _joined_up(periods: DataFrame, of: list[str], same: list[str]) -> DataFrame:
    """Periods (since, until) of each ``of`` with neighbours merged that touch and agree in the columns ``same``."""
    order = Window.partitionBy(*of).orderBy("since")
    goes_on = F.lag("until").over(order).eqNullSafe(F.col("since"))
    for c in same:
        goes_on = goes_on & F.lag(c).over(order).eqNullSafe(F.col(c))
    numbered = periods.withColumn("begins", (~goes_on).cast("int")).withColumn("nth", F.sum("begins").over(order))
    last = F.max_by("until", "since").alias("until")
    return numbered.groupBy(*of, *same, "nth").agg(F.min("since").alias("since"), last).drop("nth")


def place_code_history(listings: DataFrame, periods: DataFrame) -> DataFrame:
    """The place of every listing over time, as the dashboard showed it.

    ``listings``: all versions; ``periods``: as :func:`code_periods` returns.  A
    version stands from its arrival until a later one arrives; one that comes
    in after a later one never stands.  Returns listing_id, stateabbr, citycode,
    valid_from and valid_to, null where the code still holds.
    """
    columns = ["stateorprovince", "countyfipscode", "postalcity"]
    arrived = latest_versions(listings, ["listing_id", F.col("ingested_at").alias("since")], [*columns, "modified_at", "ingested_at"])
    so_far = Window.partitionBy("listing_id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("modified_at").over(so_far)  # of equally late changes the last arrival wins
    standing = arrived.withColumn("newest", newest).where("newest IS NULL OR modified_at >= newest")
    until = F.lead("since").over(Window.partitionBy("listing_id").orderBy("since"))
    rows = standing.select("listing_id", F.col("stateorprovince").alias("stateabbr"), "countyfipscode", clean_key("postalcity").alias("citynamenorm"), "since", until.alias("until"))
    held = periods.select(*KEY, "citycode", F.col("since").alias("from"), F.col("until").alias("to"))
    shared = rows.join(held, KEY).select(
        "listing_id", "stateabbr", "citycode", F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until")
    ).where("until IS NULL OR since < until")
    return _joined_up(shared, ["listing_id"], ["stateabbr", "citycode"]).select(
        "listing_id", "stateabbr", "citycode", F.col("since").alias("valid_from"), F.col("until").alias("valid_to")
    )
