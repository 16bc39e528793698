"""Removing lines that many sites repeat: notices, menus, slogans.

A HyperLogLog sketch per line hash counts the sites that carry the line;
sketches merge by aggregation, so a line on every page costs each task one
sketch.  Lines whose estimate is too close to the threshold to tell are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townstamp.llm.common import stored

#: Relative standard deviation of the sketches, and how many of them a doubtful estimate may lie off.
SKETCH_ERROR = 0.05
DOUBT = 5
#: How many sites a sketch of few may miss, because they fall together.
MISSED = 2


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def line_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, site, line): one row per document, source and distinct non-blank line hash."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    hashes = F.array_distinct(F.transform(lines, _line_hash))
    return docs.select("doc_id", F.xxhash64("source").alias("site"), F.explode(hashes).alias("line"))


def widespread_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites: line, first_id (the least doc_id that has it)."""
    several = F.min("site") < F.max("site")  # exact, where a sketch may take two sites for one
    spread = stored(
        occurrences.groupBy("line")
        .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("first_id"), several.alias("several"))
        .where((F.col("sites") >= min_sites * (1 - DOUBT * SKETCH_ERROR) - MISSED) & (F.col("several") | F.lit(min_sites < 2))),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + DOUBT * SKETCH_ERROR)
    exact = (
        occurrences.join(spread.where(~sure).select("line"), "line")
        .groupBy("line", "site").agg(F.min("doc_id").alias("first_id"))
        .groupBy("line").agg(F.count(F.lit(1)).alias("sites"), F.min("first_id").alias("first_id"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("line", "first_id").unionByName(exact.select("line", "first_id"))


def drop_widespread_lines(docs: DataFrame, min_sites: int = 3) -> DataFrame:
    """``docs`` without lines that stand on ``min_sites`` or more sites.

    ``docs``: (doc_id, text, source, ...); the source is the site, null being a
    site of its own.  Lines are compared without surrounding spaces.  The
    document with the least doc_id keeps such a line, so no wording leaves the
    corpus.  Texts without such lines, null and empty ones stay as they are.
    A document left without lines stays, with an empty text.
    """
    occurrences = stored(line_occurrences(docs), "line-occurrences")
    widespread = stored(widespread_lines(occurrences, min_sites), "widespread-lines")
    drops = (
        occurrences.join(widespread, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines"))
    )
    kept = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("drop.lines", _line_hash(x)))
    cleaned = F.when(F.col("drop.lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.alias("doc").join(drops.alias("drop"), F.col("doc.doc_id").eqNullSafe(F.col("drop.id")), "left")
    return joined.select(*[cleaned.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
