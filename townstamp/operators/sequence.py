"""Dense numbering in a global order without a single-partition window.

Rows are numbered within each value of a leading sort column (a state), and
each state's block is shifted by the row counts of the states before it.
Only the per-state count table -- one row per state value -- is ordered
globally, so the numbering itself stays partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, lead: Column, order: list[Column], start: Column | int = 1) -> DataFrame:
    """Add ``seq`` = ``start`` + rank of the row in (lead, *order) ascending order.

    ``lead`` must be the first sort key; nulls sort first.  Rows are assumed
    distinct in the sort order (the callers number distinct names).
    """
    keyed = df.withColumn("_lead", lead)
    counts = keyed.groupBy("_lead").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("_lead").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_lead", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_lead").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranked = keyed.withColumn("_rn", F.row_number().over(within))
    offsets = offsets.withColumnRenamed("_lead", "_olead")
    # one row per state value: a bounded table, safe to broadcast
    joined = ranked.join(F.broadcast(offsets), ranked["_lead"].eqNullSafe(offsets["_olead"]), "left")
    return joined.withColumn("seq", (F.col("_off") + F.col("_rn") - 1 + start_col).cast("long")).drop(
        "_lead", "_olead", "_rn", "_off"
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt: Column,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k, in two steps.

    Rows are first ranked within (group, salt bucket) and only each bucket's
    first ``k`` survive; the final ranking then sees at most ``buckets * k``
    rows per group.  The result is exact (the group's top ``k`` are among its
    buckets' top ``k``), while a group holding a large share of all rows is
    ranked by many tasks.  ``order`` must be a total order for ties to be stable.
    """
    salted = df.withColumn("_bucket", F.pmod(salt, F.lit(buckets)))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
