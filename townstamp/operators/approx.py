"""Estimates with bounded error, and repeatable random samples.

All estimates are single aggregates with partial (map-side) aggregation:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries
for quantiles, both merged across tasks, so a place holding a third of all
rows is still summarized by many tasks before one merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townstamp.operators.sequence import top_k_per_group

# Relative standard deviation of the distinct-count sketch (5% is the bound asked).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

def _state() -> Column:
    return F.col("stateorprovince").alias("stateabbr")


def approx_distinct_listings_per_place(stamped_rows: DataFrame) -> DataFrame:
    """Estimated distinct listings per (state, code) over all feed versions."""
    return (
        stamped_rows.where(F.col("citycode").isNotNull())
        .groupBy(_state(), "citycode")
        .agg(F.approx_count_distinct("listing_id", DISTINCT_RSD).cast("long").alias("listings_est"))
    )


def top_unresolved_names(stamped_rows: DataFrame, top: int = 20) -> DataFrame:
    """Most frequent unresolved clean names per state, up to ``top`` per state.

    Counts are exact (a partial aggregate per (state, name)), which meets any
    error bound; the per-state ranking then runs on distinct names only.
    """
    counts = (
        stamped_rows.where(F.col("citycode").isNull())
        .groupBy(_state(), "citynamenorm")
        .agg(F.count(F.lit(1)).alias("rows_est"))
    )
    order = [F.desc("rows_est"), F.asc("citynamenorm")]
    ranked = top_k_per_group(counts, ["stateabbr"], order, top, F.xxhash64("citynamenorm"), rank_col="_r")
    return ranked.drop("_r")


def price_quantiles_per_place(stamped: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile list price per place."""
    priced = stamped.where(F.col("citycode").isNotNull() & F.col("listprice").isNotNull())
    q = F.percentile_approx("listprice", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        priced.groupBy(_state(), "citycode")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("stateabbr", "citycode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def sample_per_group(rows: DataFrame, group: list[str], per_group: int = 5, seed: int = 42,
                     salt_buckets: int = 64) -> DataFrame:
    """``per_group`` distinct listings drawn uniformly per group, repeatable by ``seed``.

    Each listing gets a pseudo-random rank from a hash of (seed, listing_id);
    the smallest ranks form a uniform subset.  Ranking runs in two steps --
    within (group, salt) and then over the few survivors of each group -- so
    a huge group is ranked by many tasks, not one.
    """
    ranked = rows.withColumn("_h", F.xxhash64(F.lit(seed), "listing_id")).withColumn(
        "_salt", F.pmod(F.xxhash64(F.lit(seed + 1), "listing_id"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy(*group, "_salt").orderBy("_h", "listing_id")
    pre = ranked.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= per_group)
    w2 = Window.partitionBy(*group).orderBy("_h", "listing_id")
    picked = pre.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= per_group)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("group_size"))
    sizes = sizes.select(*[F.col(g).alias(f"_g_{g}") for g in group], "group_size")
    picked = picked.drop("_h", "_salt", "_r")
    cond = None
    for g in group:  # group keys may be null (an unknown state is its own group)
        c = picked[g].eqNullSafe(sizes[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return picked.join(sizes, cond).drop(*[f"_g_{g}" for g in group])
