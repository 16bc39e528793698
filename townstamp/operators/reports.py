"""Reports over stamped listings and the lookup.

Listing-sized inputs are first reduced to per-combination counts with a
partial (map-side) aggregate; distinct counts and windows then run on that
small table, never on raw listings, so a hot place is combined before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townstamp.functions.keys import K4_SQL, census_key, k_sql, loose_key
from townstamp.operators.curation import neighbour_pairs
from townstamp.operators.listings import DEFAULT_SCOPE, Scope, in_scope, utc_date
from townstamp.operators.sequence import top_k_per_group
from townstamp.operators.matching import (
    FIND_GAPS_SQL,
    KEY,
    LOAD_OFFICIAL_PLACES_SQL,
    LOAD_PLACE_LOOKUP_SQL,
    find_gaps,
    stamp,
)

def _state() -> Column:
    return F.col("stateorprovince").alias("stateabbr")


def _share(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def stamp_combos(combos: DataFrame, keys: DataFrame) -> DataFrame:
    """Stamp observed combinations instead of listings.

    Stamping depends only on (state, county, clean name), so stamping the
    per-combination counts and summing ``listings`` gives exactly what
    stamping every listing would, without touching the listings again.
    """
    return combos.join(keys, on=KEY, how="left")


def _sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def listings_per_place(stamped: DataFrame) -> DataFrame:
    """Listings per (state, code), merging the counties and spellings a place spans."""
    return (
        stamped.where(F.col("citycode").isNotNull())
        .groupBy("stateabbr", "citycode")
        .agg(
            _sum(F.col("listings")).alias("listings"),
            F.count_distinct("countyfipscode").alias("counties"),
            F.count_distinct("citynamenorm").alias("spellings"),
        )
    )


def coverage(stamped: DataFrame) -> DataFrame:
    """One row: listings, resolved listings and their share."""
    resolved = F.when(F.col("citycode").isNotNull(), F.col("listings"))
    return stamped.agg(_sum(F.col("listings")).alias("total"), _sum(resolved).alias("resolved")).select(
        "total", "resolved", _share(F.col("resolved"), F.col("total")).alias("share")
    )


def coverage_by_step(combos: DataFrame, steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Coverage under each of several lookups, given in order with their names, and how many rows each codes.

    The keys of all lookups are one table with a step column, so the
    combinations are joined once.
    """
    each = [
        lookup.select(F.lit(i).alias("step"), *KEY, "citycode") for i, (_, lookup) in enumerate(steps, start=1)
    ]
    rows = each[0]
    for part in each[1:]:
        rows = rows.unionByName(part)
    keys = rows.groupBy("step", *KEY).agg(F.count_distinct("citycode").alias("codes"), F.count("citycode").alias("coded"))
    one_code = (F.col("codes") == 1) & (F.col("citynamenorm") != "")
    counts = keys.join(combos.select(*KEY, "listings"), KEY, "left").groupBy("step").agg(
        _sum(F.when(one_code, F.col("listings"))).alias("resolved"), F.sum("coded").alias("rows_coded")
    )
    names = combos.sparkSession.createDataFrame([(i, rule) for i, (rule, _) in enumerate(steps, start=1)], "step int, rule string")
    total = combos.agg(_sum(F.col("listings")).alias("total")).first()["total"]
    resolved = F.coalesce("resolved", F.lit(0)).cast("long")
    return names.join(counts, "step", "left").select(
        "step", "rule", F.lit(total).cast("long").alias("total"), resolved.alias("resolved"),
        _share(resolved, F.lit(total)).alias("share"), F.coalesce("rows_coded", F.lit(0)).cast("long").alias("rows_coded"),
    )


def coverage_by_state(stamped: DataFrame) -> DataFrame:
    """Coverage per state value (a null state is its own row)."""
    resolved = F.when(F.col("citycode").isNotNull(), F.col("listings"))
    return stamped.groupBy("stateabbr").agg(
        _sum(F.col("listings")).alias("total"), _sum(resolved).alias("resolved")
    ).withColumn("share", _share(F.col("resolved"), F.col("total")))


def place_county_breakdown(stamped: DataFrame) -> DataFrame:
    """Each place's listings split back into its counties, with each county's share."""
    per_county = (
        stamped.where(F.col("citycode").isNotNull())
        .groupBy("stateabbr", "citycode", "countyfipscode")
        .agg(_sum(F.col("listings")).alias("listings"))
    )
    place = Window.partitionBy("stateabbr", "citycode")
    return per_county.withColumn("place_listings", F.sum("listings").over(place)).withColumn(
        "share", _share(F.col("listings"), F.col("place_listings"))
    )


def place_status_counts(stamped: DataFrame) -> DataFrame:
    """Listings per place and status (status text as given, null its own value)."""
    return (
        stamped.where(F.col("citycode").isNotNull())
        .groupBy(_state(), "citycode", "standardstatus")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def place_monthly_listings(stamped: DataFrame) -> DataFrame:
    """Listings per place and UTC calendar month of their last modification."""
    month = F.trunc(utc_date("modified_at"), "month").alias("month")
    return (
        stamped.where(F.col("citycode").isNotNull())
        .groupBy(_state(), "citycode", month)
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def filter_by_place(stamped: DataFrame, state: str | Column, code: str | Column) -> DataFrame:
    """The listings behind one place: exact state and code, across counties and spellings."""
    s = F.lit(state) if isinstance(state, str) else state
    c = F.lit(code) if isinstance(code, str) else code
    return stamped.where((F.col("stateorprovince") == s) & (F.col("citycode") == c))


def busiest_place(per_place: DataFrame) -> tuple[str, str] | None:
    """The (state, code) with most listings; ties to the smaller state, then code."""
    row = per_place.orderBy(F.desc("listings"), "stateabbr", "citycode").select("stateabbr", "citycode").first()
    return (row["stateabbr"], row["citycode"]) if row else None


def gap_worklist(combos: DataFrame, lookup: DataFrame) -> DataFrame:
    """Observed combinations the lookup lacks, by descending listing volume."""
    return find_gaps(combos, lookup).orderBy(F.desc("listings"), "stateabbr", "countyfipscode", "citynamenorm")


def top_gaps_per_state(stamped: DataFrame, top: int = 10) -> DataFrame:
    """Each state's largest unresolved combinations, ranked 1..top."""
    combos = stamped.where(F.col("citycode").isNull()).select(
        "stateabbr", "countyfipscode", "citynamenorm", "listings"
    )
    order = [F.desc("listings"), F.asc("countyfipscode"), F.asc("citynamenorm")]
    salt = F.xxhash64("countyfipscode", "citynamenorm")
    return top_k_per_group(combos, ["stateabbr"], order, top, salt).select(
        "stateabbr", "rank", "countyfipscode", "citynamenorm", "listings"
    )


def unresolved_breakdown(stamped: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unresolved listings per state, split into 'uncoded row' and 'no row'."""
    combos = stamped.where(F.col("citycode").isNull())
    present = lookup.select(*KEY).distinct().withColumn("_present", F.lit(True))
    flagged = combos.join(present, on=KEY, how="left")
    reason = F.when(F.col("_present"), F.lit("uncoded row")).otherwise(F.lit("no row")).alias("reason")
    return flagged.groupBy("stateabbr", reason).agg(
        F.sum("listings").alias("listings"),
        F.count_distinct("countyfipscode", "citynamenorm").alias("combos"),
    )


def place_directory(lookup: DataFrame) -> DataFrame:
    """Dropdown entries: ``Name, ST``, or ``Name (County Co.), ST`` when the name is ambiguous."""
    coded = lookup.where(F.col("citycode").isNotNull())
    names = coded.groupBy("stateabbr", "citycode").agg(
        F.min("citynamenorm").alias("name"), F.count_distinct("countyfipscode").alias("counties")
    )
    county = (
        coded.join(names.select("stateabbr", "citycode", F.col("name").alias("citynamenorm")),
                   on=["stateabbr", "citycode", "citynamenorm"], how="left_semi")
        .groupBy("stateabbr", "citycode")
        .agg(F.min("county").alias("county"))
    )
    codes_per_name = coded.groupBy("stateabbr", F.col("citynamenorm").alias("name")).agg(
        F.count_distinct("citycode").alias("_codes")
    )
    out = names.join(county, on=["stateabbr", "citycode"], how="left").join(
        codes_per_name, on=["stateabbr", "name"], how="left"
    )
    plain = F.concat(F.initcap("name"), F.lit(", "), F.col("stateabbr"))
    qualified = F.concat(F.initcap("name"), F.lit(" ("), F.initcap("county"), F.lit(" Co.), "), F.col("stateabbr"))
    return out.select(
        "stateabbr", "citycode", "name", "county",
        F.when(F.col("_codes") >= 2, qualified).otherwise(plain).alias("label"),
        "counties",
    )


def build_labels(lookup: DataFrame) -> DataFrame:
    """Add the derived label ``Name (County, ST)`` and county + code."""
    from townstamp.functions.keys import label

    return lookup.withColumn("label", label("cityname", "county", "stateabbr")).withColumn(
        "countycitycode", F.concat(F.col("countyfipscode"), F.col("citycode"))
    )


def collision_candidates(lookup: DataFrame, parsed: DataFrame) -> DataFrame:
    """County pairs sharing a code in a state; confirmed when the census has the name in both.

    Pairs are built from distinct (state, code, county) triples, so their
    number is bounded by the counties one code spans, not by listing volume.
    """
    coded = lookup.where(F.col("citycode").isNotNull())
    census = parsed.select("stateabbr", "countyfipscode", census_key("basename").alias("k5")).distinct()
    confirmed = (
        coded.select("stateabbr", "citycode", "countyfipscode", census_key("citynamenorm").alias("k5"))
        .join(census, on=["stateabbr", "countyfipscode", "k5"], how="left_semi")
        .select("stateabbr", "citycode", "countyfipscode")
        .distinct()
        .withColumn("_ok", F.lit(True))
    )
    triples = coded.select("stateabbr", "citycode", "countyfipscode").distinct().join(
        confirmed, on=["stateabbr", "citycode", "countyfipscode"], how="left"
    )
    a = triples.select("stateabbr", "citycode", F.col("countyfipscode").alias("county1"), F.col("_ok").alias("ok1"))
    b = triples.select("stateabbr", "citycode", F.col("countyfipscode").alias("county2"), F.col("_ok").alias("ok2"))
    return (
        a.join(b, on=["stateabbr", "citycode"])
        .where(F.col("county1") < F.col("county2"))
        .select(
            "stateabbr", "citycode", "county1", "county2",
            (F.coalesce(F.col("ok1"), F.lit(False)) & F.coalesce(F.col("ok2"), F.lit(False))).alias("confirmed"),
        )
    )


def spillover_candidates(lookup: DataFrame, adjacency: DataFrame, combos: DataFrame) -> DataFrame:
    """Codes an uncoded name carries in an adjacent county, with the name's listing count."""
    unc = lookup.where(F.col("citycode").isNull()).select(*KEY).distinct().withColumn("_k", loose_key("citynamenorm"))
    coded = lookup.where(F.col("citycode").isNotNull()).select(
        "stateabbr", F.col("countyfipscode").alias("neighborfipscode"), loose_key("citynamenorm").alias("_k"), "citycode"
    )
    pairs = neighbour_pairs(adjacency).select(F.col("c").alias("countyfipscode"), F.col("nb").alias("neighborfipscode"))
    cands = (
        unc.join(pairs, on="countyfipscode")
        .join(coded, on=["stateabbr", "neighborfipscode", "_k"])
        .select(*KEY, "neighborfipscode", "citycode")
        .distinct()
    )
    return cands.join(combos.select(*KEY, "listings"), on=KEY, how="left").withColumn(
        "listings", F.coalesce(F.col("listings"), F.lit(0)).cast("long")
    )


def restamp_changes(current: DataFrame, old_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Current listings whose code differs between two stampings (null-safe).

    Both key tables are joined to the same listing rows, so the listings are
    scanned once and never shuffled on ``listing_id``.
    """
    old = old_keys.withColumnRenamed("citycode", "old_citycode")
    stamped = stamp(current, new_keys)
    both = stamped.join(
        old.withColumnRenamed("stateabbr", "_s").withColumnRenamed("countyfipscode", "_c").withColumnRenamed("citynamenorm", "_n"),
        (F.col("stateorprovince") == F.col("_s")) & (stamped["countyfipscode"] == F.col("_c")) & (stamped["citynamenorm"] == F.col("_n")),
        "left",
    )
    return both.where(~F.col("old_citycode").eqNullSafe(F.col("citycode"))).select(
        "listing_id", "stateorprovince", "countyfipscode", "citynamenorm",
        "old_citycode", F.col("citycode").alias("new_citycode"),
    )


def lookup_misses(seed_lookup: DataFrame, official: DataFrame) -> DataFrame:
    """Seed rows marked not found that the official file holds under another spelling."""
    unc = seed_lookup.where(F.col("citycode").isNull()).withColumn("_k", loose_key("citynamenorm")).where(F.col("_k") != "")
    off = official.select(
        "stateabbr", "countyfipscode", loose_key("citynamenorm").alias("_k"),
        F.col("cityname").alias("dot_cityname"), F.col("citycode").alias("dot_citycode"),
    )
    matched = unc.join(off, on=["stateabbr", "countyfipscode", "_k"]).drop("_k").distinct()
    return matched.select(
        "stateabbr", "county", "countyfipscode", F.col("cityname").alias("their_cityname"),
        "dot_cityname", "dot_citycode", F.lit(None).cast("string").alias("their_note"),
    )


def coverage_by_partner(stamped: DataFrame) -> DataFrame:
    """Coverage of stamped in-scope listings per feed partner (which feeds type names the lookup misses)."""
    return stamped.groupBy(F.col("listingsourcebusinesspartner").alias("partner")).agg(
        F.count(F.lit(1)).alias("total"), F.count("citycode").alias("resolved")
    ).withColumn("share", _share(F.col("resolved"), F.col("total")))


def ambiguous_names(lookup: DataFrame, candidates: DataFrame, combos: DataFrame) -> DataFrame:
    """Names without a code for which a rule found several, with each of these codes and the name's listings.

    ``candidates``: (KEY, match_rule, citycode), distinct, of all rules.
    """
    uncoded = lookup.where(F.col("citycode").isNull()).select(*KEY).distinct()
    torn = candidates.groupBy(*KEY, "match_rule").agg(F.collect_set("citycode").alias("codes")).where(F.size("codes") > 1)
    return torn.join(uncoded, KEY, "left_semi").join(combos.select(*KEY, "listings"), KEY, "left").select(
        *KEY, "match_rule", F.explode("codes").alias("citycode"), F.size("codes").cast("long").alias("candidates"),
        F.coalesce("listings", F.lit(0)).alias("listings"),
    )


def county_states(adjacency: DataFrame) -> DataFrame:
    """The state of each county that the adjacency table lists under one state only: (countyfipscode, stateabbr)."""
    state = F.regexp_extract("countyname", "([A-Z]{2})$", 1)
    return (
        adjacency.groupBy("countyfipscode").agg(F.count_distinct(state).alias("n"), F.min(state).alias("stateabbr"))
        .where("n = 1 AND stateabbr != ''").drop("n")
    )


def full_county_code(code: Column | str) -> Column:
    """A county code with the leading zero that some feeds lose."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code.rlike(r"^[0-9]{4}\z"), F.concat(F.lit("0"), code)).otherwise(code)


def misplaced_listings(unresolved: DataFrame, keys: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Listings that get a code once their state or the leading zero of their county code is put right.

    ``unresolved``: in-scope listings without a code; ``keys``: the stamping
    table.  The state is that of the county.
    """
    true_county = full_county_code("countyfipscode").alias("true_countyfipscode")
    given = F.struct("stateorprovince", "countyfipscode").alias("given")
    states = county_states(adjacency).select(F.col("countyfipscode").alias("true_countyfipscode"), F.col("stateabbr").alias("true_stateabbr"))
    rows = unresolved.select("listing_id", "listingsourcebusinesspartner", "postalcity", given, true_county).join(states, "true_countyfipscode")
    put_right = F.struct("true_stateabbr", "true_countyfipscode")
    rows = rows.where(~put_right.eqNullSafe(F.col("given"))).withColumns(
        {"stateorprovince": F.col("true_stateabbr"), "countyfipscode": F.col("true_countyfipscode")}
    )
    return stamp(rows, keys).where(F.col("citycode").isNotNull()).select(
        "listing_id", "listingsourcebusinesspartner", "given.stateorprovince", "given.countyfipscode", "postalcity",
        "true_stateabbr", "true_countyfipscode", "citycode",
    )


def missing_county_listings(current: DataFrame, keys: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Listings out of scope only for want of a county code, where all others of their zip code lie in one county.

    ``current``: the current listings; ``keys``: the stamping table.  Returns
    the listings with that county and the code it leads to, null if none.
    """
    county = full_county_code("countyfipscode")
    known = current.where(county.rlike(r"^[0-9]{5}\z") & (F.trim("postalcode") != ""))
    # min and max tell whether there is one county, and tasks combine them before the shuffle
    zips = known.groupBy("postalcode").agg(F.min(county).alias("true_countyfipscode"), F.max(county).alias("other")).where("true_countyfipscode = other")
    filled = current.where(F.col("countyfipscode").isNull()).join(zips.drop("other"), "postalcode")
    found = stamp(filled.withColumn("countyfipscode", F.col("true_countyfipscode")).where(in_scope(scope)), keys)
    return found.select(
        "listing_id", "listingsourcebusinesspartner", "stateorprovince", "postalcity", "postalcode", "true_countyfipscode", "citycode"
    )


def dropdown_suggestions(lookup: DataFrame, directory: DataFrame, per_place: DataFrame, places: int = 10) -> DataFrame:
    """For every beginning of a place's spellings, the ``places`` with most listings that have such a spelling.

    ``directory``: labels; ``per_place``: listings of each place.
    """
    name = F.trim("citynamenorm")
    spellings = lookup.where(F.col("citycode").isNotNull() & (name != "")).select("stateabbr", "citycode", name.alias("name")).distinct()
    starts = F.transform(F.sequence(F.lit(1), F.length("name")), lambda n: F.substring("name", F.lit(1), n))
    prefixes = spellings.select("stateabbr", "citycode", F.explode(starts).alias("prefix")).where(~F.col("prefix").endswith(" ")).distinct()
    place = ["stateabbr", "citycode"]
    sized = prefixes.join(per_place.select(*place, "listings"), place, "left").fillna(0, ["listings"])
    top = top_k_per_group(
        sized, ["prefix"], [F.desc("listings"), F.col("stateabbr"), F.col("citycode")], places, F.xxhash64(*place), rank_col="position"
    )
    return top.join(directory.select(*place, "label"), place, "left").select(
        "prefix", F.col("position").cast("long").alias("position"), *place, "label", "listings"
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------

GAP_WORKLIST_SQL = f"""
SELECT * FROM ({FIND_GAPS_SQL}) g
ORDER BY listings DESC, stateabbr ASC NULLS FIRST, countyfipscode ASC NULLS FIRST, citynamenorm ASC NULLS FIRST
"""

LOOKUP_MISSES_SQL = f"""
SELECT l.stateabbr, l.county, l.countyfipscode, l.cityname AS their_cityname,
       o.cityname AS dot_cityname, o.citycode AS dot_citycode, CAST(NULL AS VARCHAR) AS their_note
FROM (SELECT DISTINCT * FROM ({LOAD_PLACE_LOOKUP_SQL}) WHERE citycode IS NULL) l
JOIN (SELECT DISTINCT cityname, citycode, stateabbr, countyfipscode, citynamenorm FROM ({LOAD_OFFICIAL_PLACES_SQL})) o
  ON o.stateabbr = l.stateabbr AND o.countyfipscode = l.countyfipscode
 AND {k_sql(K4_SQL, "o.citynamenorm")} = {k_sql(K4_SQL, "l.citynamenorm")}
 AND {k_sql(K4_SQL, "l.citynamenorm")} <> ''
"""
