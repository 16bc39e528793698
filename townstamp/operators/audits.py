"""Audits: each returns the offending rows, and an empty result means pass.

All audits run on lookup-sized tables.  Pair-shaped audits are driven by the
county adjacency table (bounded by each county's few neighbours) instead of
pairing every row of a group with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townstamp.functions.keys import census_key, fold_key, loose_key, minted_number
from townstamp.operators.census import dual_names
from townstamp.operators.curation import decisions_of, minted_twin_sets, neighbour_pairs
from townstamp.operators.matching import KEY, LOAD_OFFICIAL_PLACES_SQL


def _coded(lookup: DataFrame) -> DataFrame:
    return lookup.where(F.col("citycode").isNotNull())


def audit_duplicate_keys(lookup: DataFrame) -> DataFrame:
    """Keys held by two or more rows (they would double-count listings)."""
    return (
        lookup.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("citycode").alias("codes"))
        .where(F.col("rows") >= 2)
    )


def audit_wrong_merges(lookup: DataFrame) -> DataFrame:
    """Codes whose names still differ after all typographic folding."""
    return (
        _coded(lookup)
        .groupBy("stateabbr", "citycode")
        .agg(
            F.count_distinct(loose_key("citynamenorm")).alias("keys"),
            F.array_join(F.sort_array(F.collect_set("citynamenorm")), ", ").alias("names"),
        )
        .where(F.col("keys") >= 2)
    )


def audit_minted_collisions(lookup: DataFrame, decisions: DataFrame, renumbering: DataFrame | None = None) -> DataFrame:
    """L codes over two or more (state, name) pairs, bar protected groups.

    Decisions name a protected group by the code it had before renumbering.
    ``renumbering`` (old_citycode, new_citycode) says which one it has now;
    without it the lookup's codes are those of the decisions.
    """
    protected = decisions_of(decisions, "keep_group").select("citycode").distinct()
    if renumbering is not None:
        protected = protected.join(renumbering, F.col("citycode") == F.col("old_citycode")).select(F.col("new_citycode").alias("citycode"))
    return (
        lookup.where(F.col("citycode").startswith("L"))
        .groupBy("citycode")
        .agg(F.count_distinct("stateabbr", "citynamenorm").alias("pairs"))
        .where(F.col("pairs") >= 2)
        .join(protected, on="citycode", how="left_anti")
    )


def audit_township_splits(lookup: DataFrame, parsed: DataFrame) -> DataFrame:
    """T codes without a census township and borough/city of that name in the county."""
    duals = dual_names(parsed)
    t_rows = lookup.where(F.col("citycode").startswith("T")).withColumn("k5", census_key("citynamenorm"))
    return t_rows.join(duals, on=["stateabbr", "countyfipscode", "k5"], how="left_anti").select(
        "stateabbr", "countyfipscode", "cityname", "citynamenorm", "citycode"
    )


def audit_inherited_codes(lookup: DataFrame, official: DataFrame) -> DataFrame:
    """Inherited codes that the official file contradicts in the same county."""
    inherited = lookup.where(F.col("match_rule") == "inherit_unique_code").withColumn("_k", fold_key("citynamenorm"))
    off = official.select(
        "stateabbr", "countyfipscode", F.col("citynamenorm").alias("_k"), F.col("citycode").alias("official_citycode")
    )
    return (
        inherited.join(off, on=["stateabbr", "countyfipscode", "_k"])
        .where(F.col("official_citycode") != F.col("citycode"))
        .drop("_k")
        .distinct()
        .select("stateabbr", "countyfipscode", "county", "citynamenorm", "citycode", "official_citycode")
    )


def audit_wrong_splits(lookup: DataFrame, adjacency: DataFrame) -> DataFrame:
    """One loose name on two codes in adjacent counties of a state."""
    rows = _coded(lookup).select(
        "stateabbr", loose_key("citynamenorm").alias("name_key"), "countyfipscode", "citycode"
    ).distinct()
    pairs = neighbour_pairs(adjacency).where(F.col("c") < F.col("nb"))
    left = rows.select("stateabbr", "name_key", F.col("countyfipscode").alias("county1"), F.col("citycode").alias("code1"))
    right = rows.select("stateabbr", "name_key", F.col("countyfipscode").alias("county2"), F.col("citycode").alias("code2"))
    linked = left.join(pairs, left["county1"] == pairs["c"]).select(
        "stateabbr", "name_key", "county1", "code1", F.col("nb").alias("county2")
    )
    return (
        linked.join(right, on=["stateabbr", "name_key", "county2"])
        .where(F.col("code1") != F.col("code2"))
        .select("stateabbr", "name_key", "county1", "county2", "code1", "code2")
        .distinct()
    )


def audit_minted_sequence(lookup: DataFrame) -> DataFrame:
    """Runs of missing numbers inside the L0001..L9999 sequence.

    At most 9,999 distinct numbers exist, so ordering them is bounded.
    """
    nums = lookup.select(minted_number("citycode").alias("n")).where(F.col("n").isNotNull()).distinct()
    nxt = F.lead("n").over(Window.orderBy("n"))
    return (
        nums.withColumn("nx", nxt)
        .where(F.col("nx") - F.col("n") > 1)
        .select(
            (F.col("n") + 1).cast("int").alias("gap_start"),
            (F.col("nx") - 1).cast("int").alias("gap_end"),
            (F.col("nx") - F.col("n") - 1).cast("int").alias("missing"),
        )
    )


def audit_minted_twins(lookup: DataFrame, parsed: DataFrame) -> DataFrame:
    """Minted plain and township names of a county still on separate codes."""
    return minted_twin_sets(lookup, parsed).select(
        "stateabbr", "countyfipscode", "fold_key", F.col("codes").cast("long"), "names"
    )


def audit_official_duplicates(official: DataFrame) -> DataFrame:
    """Official keys listed with several codes (the source of insert fan-out)."""
    return (
        official.groupBy(*KEY)
        .agg(
            F.count_distinct("citycode").alias("_n"),
            F.array_join(F.sort_array(F.collect_set("citycode")), ", ").alias("codes"),
            F.array_join(F.sort_array(F.collect_set("cityname")), ", ").alias("spellings"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def decision_conflicts(lookup: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decisions that contradict each other or the rebuilt lookup, one row per problem.

    Checked before curating: a name both approved and excluded for minting, a
    reject or split naming no lookup row, a reassignment to a code the state
    does not hold, an alias whose target holds no single code, and a protected
    group code that no collision split creates.
    """
    d = decisions.select("decision_id", "kind", "stateabbr", "countyfipscode", "cityname", "citycode",
                         "newcitycode", "targetname")
    out_cols = ["decision_id", "kind", "stateabbr", "cityname", "problem"]

    def flag(df: DataFrame, problem: str) -> DataFrame:
        return df.select("decision_id", "kind", "stateabbr", "cityname", F.lit(problem).alias("problem"))

    def of(kind: str) -> DataFrame:
        return d.where(F.col("kind") == kind)

    mint_pairs = of("mint").select("stateabbr", "cityname").distinct()
    both = of("exclude").join(mint_pairs, on=["stateabbr", "cityname"], how="left_semi")
    both = both.unionByName(of("mint").join(of("exclude").select("stateabbr", "cityname"),
                                            on=["stateabbr", "cityname"], how="left_semi"))
    rows = lookup.select("stateabbr", "countyfipscode", F.col("citynamenorm").alias("cityname"), "citycode")
    reject_missing = of("reject").join(rows, on=["stateabbr", "countyfipscode", "cityname", "citycode"], how="left_anti")
    township_missing = of("split_township").join(
        rows.select("stateabbr", "countyfipscode", "cityname"), on=["stateabbr", "countyfipscode", "cityname"],
        how="left_anti",
    )
    collision_missing = of("split_collision").join(
        rows.select("stateabbr", "countyfipscode", "citycode"), on=["stateabbr", "countyfipscode", "citycode"],
        how="left_anti",
    )
    state_codes = rows.where(F.col("citycode").isNotNull()).select("stateabbr", F.col("citycode").alias("newcitycode")).distinct()
    reassign_unknown = of("reassign").join(state_codes, on=["stateabbr", "newcitycode"], how="left_anti")
    target_codes = (
        rows.where(F.col("citycode").isNotNull())
        .groupBy("stateabbr", F.col("cityname").alias("targetname"))
        .agg(F.count_distinct("citycode").alias("_n"))
        .where(F.col("_n") == 1)
        .select("stateabbr", "targetname")
    )
    alias_unresolved = of("alias").join(target_codes, on=["stateabbr", "targetname"], how="left_anti")
    created = of("split_collision").select(F.col("newcitycode").alias("citycode")).distinct()
    keep_orphan = of("keep_group").join(created, on="citycode", how="left_anti")
    parts = [
        flag(both, "minted and excluded"),
        flag(reject_missing, "reject names no lookup row"),
        flag(township_missing, "township split names no lookup row"),
        flag(collision_missing, "collision split names no lookup row"),
        flag(reassign_unknown, "reassign target code not in state"),
        flag(alias_unresolved, "alias target holds no single code"),
        flag(keep_orphan, "protected code made by no collision split"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*out_cols)


# -- reference SQL (DuckDB) ---------------------------------------------------------

AUDIT_OFFICIAL_DUPLICATES_SQL = f"""
SELECT stateabbr, countyfipscode, citynamenorm,
       string_agg(DISTINCT citycode, ', ' ORDER BY citycode) AS codes,
       string_agg(DISTINCT cityname, ', ' ORDER BY cityname) AS spellings
FROM ({LOAD_OFFICIAL_PLACES_SQL}) o
GROUP BY 1, 2, 3 HAVING count(DISTINCT citycode) >= 2
"""
