"""Reports over the lookup versions published so far.

``published`` holds every version as one whole lookup: the lookup's columns,
``version`` and ``published_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townstamp.functions.keys import fold_key, loose_key
from townstamp.operators.matching import KEY


def latest_version(published: DataFrame) -> DataFrame:
    """The rows of the greatest version; none if nothing is published."""
    newest = published.agg(F.max("version")).first()[0]
    return published.where(F.col("version") == F.lit(newest))


def coverage_trend(combos: DataFrame, published: DataFrame) -> DataFrame:
    """Coverage of today's in-scope listings per state under each published version.

    ``combos``: listings per observed (state, county, clean name).  All
    versions are matched in one join; a key counts if that version gives it
    exactly one code.
    """
    keys = (
        published.where(F.col("citynamenorm") != "")
        .groupBy("version", *KEY).agg(F.count_distinct("citycode").alias("codes"))
        .where("codes = 1").drop("codes")
    )
    resolved = combos.join(keys, KEY).groupBy("version", "stateabbr").agg(F.sum("listings").alias("hits"))
    versions = published.groupBy("version").agg(F.max("published_at").alias("published_at")).collect()  # one row per publication
    if not versions:
        versions, combos = [(None, None)], combos.limit(0)
    each = F.array(*[F.struct(F.lit(v).cast("long").alias("version"), F.lit(at).cast("timestamp").alias("published_at")) for v, at in versions])
    totals = combos.groupBy("stateabbr").agg(F.sum("listings").alias("total")).select("stateabbr", "total", F.inline(each))
    same = (totals["version"] == resolved["version"]) & totals["stateabbr"].eqNullSafe(resolved["stateabbr"])
    joined = totals.join(resolved, same, "left").select(
        totals["version"], "published_at", totals["stateabbr"], "total", F.coalesce("hits", F.lit(0)).alias("resolved")
    )
    before = F.lag("resolved").over(Window.partitionBy("stateabbr").orderBy("version"))
    return joined.select("*", (F.col("resolved") / F.col("total")).alias("share"), (F.col("resolved") - before).alias("gained"))


def unresolved_names(combos: DataFrame, lookup: DataFrame) -> DataFrame:
    """Names that the lookup holds without a code, and observed ones that it lacks: distinct KEY."""
    coded = lookup.groupBy(*KEY).agg(F.count("citycode").alias("codes"))
    return coded.where("codes = 0").select(*KEY).unionByName(combos.select(*KEY).join(coded, KEY, "left_anti")).distinct()


def alias_candidates(combos: DataFrame, lookup: DataFrame, official: DataFrame) -> DataFrame:
    """Official places of the county that an unresolved name looks like a one-letter typo or an abbreviation of.

    ``official``: with its fold key as ``citynamenorm``.  A typo is one letter
    inserted, deleted or replaced between the loose keys; an abbreviation has
    as many words, each beginning the official one.  Two names meet where one
    of these can hold: keys a letter apart agree once the right letter is taken
    out of each, and abbreviations agree in their words' first letters.
    """
    county = ["stateabbr", "countyfipscode"]
    places = official.select(
        *county, F.col("cityname").alias("official_cityname"), "citycode", F.col("citynamenorm").alias("o_fold"), loose_key("citynamenorm").alias("o_key")
    ).where("o_key != ''").distinct()
    names = unresolved_names(combos, lookup).select(*KEY, fold_key("citynamenorm").alias("fold"), loose_key("citynamenorm").alias("key"))
    names = names.where("key != ''").join(places.select(*county, F.col("o_key").alias("key")), [*county, "key"], "left_anti")

    def words_of(fold: str) -> Column:
        return F.array_remove(F.split(fold, " "), "")

    def points(key: str, fold: str) -> Column:
        shorter = F.expr(f"transform(sequence(1, length({key})), i -> concat('typo ', substring({key}, 1, i - 1), substring({key}, i + 1)))")
        initials = F.array_join(F.transform(words_of(fold), lambda word: F.substring(word, 1, 1)), " ")
        return F.explode(F.array_distinct(F.concat(shorter, F.array(F.concat(F.lit("typo "), key), F.concat(F.lit("words "), initials))))).alias("at")

    pairs = names.select("*", points("key", "fold")).join(places.select("*", points("o_key", "o_fold")), [*county, "at"]).drop("at").distinct()
    begins = F.forall(F.zip_with(words_of("fold"), words_of("o_fold"), lambda a, b: F.coalesce(b.startswith(a), F.lit(False))), lambda x: x)
    judged = pairs.withColumns({
        "typo": F.levenshtein("key", "o_key") == 1,
        "abbreviation": (F.size(words_of("fold")) == F.size(words_of("o_fold"))) & begins & (words_of("fold") != words_of("o_fold")),
    }).where("typo OR abbreviation")
    found = judged.groupBy(*KEY, "official_cityname", "citycode").agg(F.max("typo").alias("typo"), F.max("abbreviation").alias("abbreviation"))
    return found.join(combos.select(*KEY, "listings"), KEY, "left").fillna(0, ["listings"])


def compound_name_candidates(combos: DataFrame, lookup: DataFrame, official: DataFrame) -> DataFrame:
    """Uncoded names that read as two official places of their county written as one.

    ``lookup``: the latest published version; ``official``: with its fold key
    as ``citynamenorm``.  Every cut of a name's loose key in two is looked up,
    so the places may be joined by a space, a hyphen or nothing.
    """
    names = unresolved_names(combos, lookup).withColumn("whole", loose_key("citynamenorm"))

    places = official.select("stateabbr", "countyfipscode", loose_key("citynamenorm").alias("part"), "cityname", "citycode").distinct()
    places = places.where(F.col("part") != "")
    spelled = places.select("stateabbr", "countyfipscode", F.col("part").alias("whole"))
    names = names.join(spelled, ["stateabbr", "countyfipscode", "whole"], "left_anti").where(F.length("whole") > 1)

    def side(prefix: str) -> DataFrame:
        return places.select("stateabbr", "countyfipscode", F.col("part").alias(prefix), F.col("cityname").alias(f"{prefix}_cityname"),
                             F.col("citycode").alias(f"{prefix}_citycode"))

    cuts = names.select(*KEY, "whole", F.explode(F.sequence(F.lit(1), F.length("whole") - 1)).alias("cut")).select(
        *KEY, F.expr("substring(whole, 1, cut)").alias("first"), F.expr("substring(whole, cut + 1)").alias("second")
    )
    pairs = (
        cuts.join(side("first"), ["stateabbr", "countyfipscode", "first"])
        .join(side("second"), ["stateabbr", "countyfipscode", "second"])
        .where(F.col("first_citycode") != F.col("second_citycode"))
    )
    return pairs.join(combos.select(*KEY, "listings"), KEY, "left").select(
        *KEY, "first_cityname", "first_citycode", "second_cityname", "second_citycode", F.coalesce("listings", F.lit(0)).alias("listings")
    ).distinct()


def name_codes(lookup: DataFrame, *by: str) -> DataFrame:
    """The code of every name, null where its rows hold none or several, within each value of the columns ``by``."""
    one = F.when(F.count_distinct("citycode") == 1, F.min("citycode"))
    return lookup.groupBy(*by, *KEY).agg(one.alias("citycode"))


def changed_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Names whose code differs between two lookups: KEY, old_citycode, new_citycode; null for no or no single code."""
    before, after = name_codes(old), name_codes(new)
    return (
        before.withColumnRenamed("citycode", "old_citycode").join(after.withColumnRenamed("citycode", "new_citycode"), KEY, "full_outer")
        .where(~F.col("old_citycode").eqNullSafe(F.col("new_citycode")))
    )


def translate_place_codes(published: DataFrame, combos: DataFrame) -> DataFrame:
    """What the codes of earlier versions became in the latest, with the names and listings that went each way.

    A name's code is the only one of its rows.  Where a code's names went to
    several codes, ``successor`` marks the one with most listings, then most
    names, then the least code.
    """
    codes = name_codes(published, "version").where(F.col("citycode").isNotNull())
    newest = published.agg(F.max("version")).first()[0]
    latest = codes.where(F.col("version") == F.lit(newest)).select(*KEY, F.col("citycode").alias("new_citycode"))
    earlier = codes.where(F.col("version") < F.lit(newest)).withColumnRenamed("citycode", "old_citycode")
    moves = (
        earlier.join(latest, KEY, "left").join(combos.select(*KEY, "listings"), KEY, "left")
        .groupBy("version", "stateabbr", "old_citycode", "new_citycode")
        .agg(F.count(F.lit(1)).alias("names"), F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"))
    )
    known = F.col("new_citycode").isNotNull()
    best = Window.partitionBy("version", "stateabbr", "old_citycode").orderBy(F.desc(known), F.desc("listings"), F.desc("names"), "new_citycode")
    return moves.withColumn("successor", known & (F.row_number().over(best) == 1))
