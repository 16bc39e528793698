"""Where codes came from: undoing a rule together with everything that was copied from its rows.

A copied code has sources: rows of its state and code that the copying rule
matches with it.  Rows meet at keys such as (state, code, variant spelling)
instead of in pairs, so the links grow with the lookup, not with its square.
Each round passes one step along all chains at once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.functions.keys import loose_key, variant_key
from townstamp.operators.curation import INSERTING_RULES, decisions_of, neighbour_pairs
from townstamp.operators.matching import KEY
from townstamp.sources.tables import LOOKUP_COLUMNS

COPYING_RULES = ("fill_sibling_variants", "inherit_unique_code", "inherit_variant_code", "add_fold_aliases", "apply_aliases")
REUSED_NOTE = "reused from adjacent county"
ROW = [*KEY, "citycode", "match_rule", "reused"]


def _reused() -> Column:
    """True for a minted code that was taken over from the same name next door."""
    note = F.array_contains(F.split("notes", r" \| "), REUSED_NOTE)
    return (F.col("match_rule").eqNullSafe("mint_incremental") & F.coalesce(note, F.lit(False))).alias("reused")


def _meeting_points(rows: DataFrame, points: list[tuple[str, list[Column | str]]]) -> DataFrame:
    """(id, at): each row at every point given as a tag and the values that must agree; none where a value is null or empty."""
    def point(tag: str, parts: list[Column | str]) -> Column:
        values = [F.col(p) if isinstance(p, str) else p for p in ["stateabbr", "citycode", *parts]]
        known = F.lit(True)
        for value in values:
            known = known & (value != "")
        return F.when(known, F.concat_ws("|", F.lit(tag), *values))

    return rows.select("id", F.explode(F.array(*[point(*p) for p in points])).alias("at")).where(F.col("at").isNotNull())


def _sources_wanted(copies: DataFrame, decisions: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Where each copy would meet its sources."""
    n = F.col("citynamenorm")
    names = {
        "fill_sibling_variants": [
            ("packed", ["countyfipscode", F.replace(n, F.lit(" "), F.lit(""))]), ("local", ["countyfipscode", F.replace(n, F.lit("SAINT "), F.lit("ST "))]),
            ("saint", ["countyfipscode", n]),
        ],
        "inherit_unique_code": [("name", [n])],
        "inherit_variant_code": [("variant", [variant_key(n)])],
        "add_fold_aliases": [("loose", ["countyfipscode", loose_key(n)])],
    }
    wanted = [_meeting_points(copies.where(F.col("match_rule") == rule), points) for rule, points in names.items()]
    aliases = decisions_of(decisions, "alias").select("stateabbr", F.col("cityname").alias("citynamenorm"), "targetname").distinct()
    aliased = copies.where(F.col("match_rule") == "apply_aliases").join(aliases, ["stateabbr", "citynamenorm"])
    near = copies.where("reused").join(neighbour_pairs(adjacency), F.col("countyfipscode") == F.col("c"))
    wanted += [_meeting_points(aliased, [("name", ["targetname"])]), _meeting_points(near, [("local", ["nb", n])])]
    out = wanted[0]
    for part in wanted[1:]:
        out = out.unionByName(part)
    return out


def fallen_codes(lookup: DataFrame, rule: str, decisions: DataFrame, adjacency: DataFrame,
                 checkpoint: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Coded rows that go when ``rule`` is undone: its own, and copies that lead back to its rows alone.

    ``checkpoint(df, round)`` writes a round and reads it back.  Returns KEY,
    citycode, match_rule, reused, and copies: the steps to the nearest row of
    the rule, 0 for its own.
    """
    rows = lookup.where(F.col("citycode").isNotNull()).select(*KEY, "citycode", "match_rule", _reused()).distinct()
    rows = checkpoint(rows.withColumn("id", F.sha2(F.to_json(F.struct(*ROW)), 256)), -3)
    own = F.col("match_rule").eqNullSafe(rule)
    copied = ~own & (F.coalesce(F.col("match_rule").isin(*COPYING_RULES), F.lit(False)) | F.col("reused"))
    n = F.col("citynamenorm")
    offered = checkpoint(_meeting_points(rows, [
        ("packed", ["countyfipscode", F.replace(n, F.lit(" "), F.lit(""))]), ("local", ["countyfipscode", n]),
        ("saint", ["countyfipscode", F.replace(n, F.lit("ST "), F.lit("SAINT "))]), ("name", [n]), ("variant", [variant_key(n)]),
        ("loose", ["countyfipscode", loose_key(n)]),
    ]), -2)
    wanted = checkpoint(_sources_wanted(rows.where(copied), decisions, adjacency), -1)

    # copies: steps to a row of the rule, null if none is known; kept: another origin is reached
    reached = checkpoint(rows.select("id", F.when(own, 0).alias("copies"), (~own & ~copied).alias("kept")), 0)
    for rnd in count(1):
        points = offered.join(reached, "id").groupBy("at").agg(F.min("copies").alias("copies"), F.max("kept").alias("kept"))
        found = wanted.join(points, "at").groupBy("id").agg((F.min("copies") + 1).alias("new"), F.max("kept").alias("new_kept"))
        copies, kept = F.least("copies", "new"), F.col("kept") | F.coalesce("new_kept", F.lit(False))
        moved = (~copies.eqNullSafe(F.col("copies")) | (kept != F.col("kept"))).alias("moved")
        reached = checkpoint(reached.join(found, "id", "left").select("id", copies.alias("copies"), kept.alias("kept"), moved), rnd)
        if reached.where("moved").limit(1).count() == 0:
            break
    return rows.join(reached.where("copies IS NOT NULL AND NOT kept").select("id", "copies"), "id").drop("id")


def without_fallen(lookup: DataFrame, fallen: DataFrame) -> DataFrame:
    """``lookup`` after the undo: fallen rows of inserting rules are deleted, the code and rule of others cleared."""
    same = F.lit(True)
    for c in ROW:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}"))
    joined = lookup.withColumn("reused", _reused()).alias("l").join(fallen.select(*ROW, F.lit(True).alias("gone")).alias("f"), same, "left")
    gone = F.col("gone").isNotNull()
    inserted = gone & F.coalesce(F.col("l.match_rule").isin(*INSERTING_RULES), F.lit(False))
    return joined.where(~inserted).select(*[
        (F.when(~gone, F.col(f"l.{c}")) if c in ("citycode", "match_rule") else F.col(f"l.{c}")).alias(c) for c in LOOKUP_COLUMNS
    ])
