"""Bringing a resolved lookup up to date when listings and official rows arrive.

The first stages of the cascade read the seed lookup alone.  What the later
ones do to a name depends only on rows of its county with the same loose key:
official places, observed names and lookup rows that spell alike.  So only the
(state, county, loose key) groups that new rows touch are resolved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import loose_key
from townstamp.operators import listings, matching
from townstamp.operators.matching import KEY
from townstamp.plans.pipeline import Pipeline
from townstamp.sources.snapshots import snapshot_diff

GROUP = ["stateabbr", "countyfipscode", "name_key"]
SEED_STAGES = 3  # stages of the cascade that read nothing but the lookup


def updated_combos(combos: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Observed combinations after some listings changed from ``before`` to ``after`` (their in-scope current versions)."""
    changes = combos.unionByName(listings.observed_combos(after)).unionByName(
        listings.observed_combos(before).withColumn("listings", -F.col("listings"))
    )
    return changes.groupBy(*KEY).agg(F.sum("listings").alias("listings")).where("listings > 0")


def refresh_place_lookup(earlier: Pipeline, new_listings: DataFrame, new_official: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The refreshed lookup and what changed in it.

    ``earlier``: the run that resolved the lookup so far; ``new_listings`` and
    ``new_official``: the rows that arrived since, as delivered.  Both results
    are written under its folder.  Rows that were there before change nothing.
    """
    known = earlier.official
    official = earlier.stage("refresh_official", lambda: known.unionByName(matching.load_official_places(new_official)).distinct())

    columns = [*listings.COMBO_COLUMNS]
    ids = new_listings.select("listing_id").distinct()
    old_rows = earlier.raw_listings.join(ids, "listing_id", "left_semi")
    before = listings.scope_listings(listings.current_listings(old_rows, columns), earlier.scope)
    both = old_rows.unionByName(new_listings.select(*old_rows.columns))
    after = listings.scope_listings(listings.current_listings(both, columns), earlier.scope)
    combos = earlier.stage("refresh_combos", lambda: updated_combos(earlier.combos, before, after))

    def grouped(df: DataFrame) -> DataFrame:
        return df.withColumn("name_key", loose_key("citynamenorm"))

    old_keys, new_keys = earlier.combos.select(*KEY), combos.select(*KEY)
    names = old_keys.join(new_keys, KEY, "left_anti").unionByName(new_keys.join(old_keys, KEY, "left_anti"))
    places = official.join(known, known.columns, "left_anti").select(*KEY)
    touched = earlier.stage("refresh_touched", lambda: grouped(names.unionByName(places)).select(*GROUP).distinct())

    def only_touched(df: DataFrame) -> DataFrame:
        return grouped(df).join(touched, GROUP, "left_semi").drop("name_key")

    resolved_by_seed = earlier.cascade_stages[SEED_STAGES][1]
    lookup, some_combos, some_official = only_touched(resolved_by_seed), only_touched(combos), only_touched(official)
    again = earlier.stage("refresh_1", lambda: matching.match_official(lookup, some_official))
    again = earlier.stage("refresh_2", lambda df=again: matching.add_from_official(df, some_combos, some_official))
    again = earlier.stage("refresh_3", lambda df=again: matching.match_official_loose(df, some_official))
    again = earlier.stage("refresh_4", lambda df=again: matching.add_from_official_loose(df, some_combos, some_official))
    untouched = grouped(earlier.resolved).join(touched, GROUP, "left_anti").drop("name_key")
    refreshed = earlier.stage("refreshed_lookup", lambda: untouched.unionByName(again))
    return refreshed, snapshot_diff(only_touched(earlier.resolved), again)
