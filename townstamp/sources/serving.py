"""The serving table: stamped current listings laid out by state, then by place name.

Dashboards filter it by (state, code), so they read the files of one state
only, and within a file the sorted codes let the reader skip most row groups.
Each state is dealt to parts by a hash of county and clean name.  A lookup
change concerns such keys, so a restamp rewrites the parts that hold a changed
key and leaves every other file as it was.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.sources.workspace import sized_broadcast

LAYOUT = ["stateorprovince", "part"]
KEY = ["stateorprovince", "countyfipscode", "citynamenorm"]


def key_part(parts: int) -> Column:
    """The part of its state that a listing's county and clean name belong to."""
    return F.pmod(F.xxhash64("countyfipscode", "citynamenorm"), F.lit(parts)).cast("int").alias("part")


def write_serving(stamped: DataFrame, serving: str, parts: int = 16) -> None:
    """Write the serving table; a part of much data gets several files, small parts share tasks."""
    _laid_out(stamped.withColumn("part", key_part(parts))).parquet(serving)


def _laid_out(rows: DataFrame):
    spread = rows.hint("rebalance", *LAYOUT).sortWithinPartitions(*LAYOUT, "citycode")
    return spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT)


def merge_restamped(spark: SparkSession, serving: str, changed: DataFrame, parts: int = 16) -> None:
    """Apply ``changed`` (listing_id, state, county, clean name, new_citycode) to the serving table.

    Only the parts with changed listings are read and replaced, by dynamic
    partition overwrite: it puts new files in place after all old ones were
    read.  Of these parts only listings whose key has a change are shuffled to
    find their new code.  ``parts`` is as the table was written with.
    """
    current = spark.read.parquet(serving)
    touched = changed.select(F.col("stateorprovince").alias("_state"), key_part(parts).alias("_part")).distinct()
    here = current["stateorprovince"].eqNullSafe(touched["_state"]) & (current["part"] == touched["_part"])
    keys = sized_broadcast(changed.select(*[F.col(c).alias(f"_{c}") for c in KEY]).distinct())
    same_key = reduce(and_, [current[c].eqNullSafe(keys[f"_{c}"]) for c in KEY])
    others = current.join(touched, here, "left_semi").join(keys, same_key, "left_anti")
    restamped = _apply(current.join(keys, same_key, "left_semi"), changed, current.columns)
    _laid_out(restamped.unionByName(others)).parquet(serving)


def _apply(rows: DataFrame, changed: DataFrame, cols: list[str]) -> DataFrame:
    ch = changed.select("listing_id", "new_citycode", F.lit(True).alias("_hit"))
    joined = rows.join(ch, on="listing_id", how="left")
    code = F.when(F.col("_hit").isNotNull(), F.col("new_citycode")).otherwise(F.col("citycode"))
    return joined.select(*[(code if c == "citycode" else F.col(c)).alias(c) for c in cols])
