"""Mixing sources to target weights, measured in words.

Every document gets a hash-random key.  Sorting a source by that key and
taking documents until its budget is reached is a random sample of exactly the
wanted size.  No source is sorted in one task: keys fall into equal ranges,
the ranges' word counts are summed up first, and only the range in which a
source's budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townstamp.llm.common import stored, word_count

KEY_BITS = 31


def _source_key(source: str) -> Column:
    """The source as a text that is never null and sorts by code point, null last."""
    return F.when(F.col(source).isNull(), F.lit("b")).otherwise(F.concat(F.lit("a"), F.col(source)))


def _random_key(doc_id: str, text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - KEY_BITS)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (source_key, source_size) with the words that the mix wants of each.

    The sources, ordered by key, weigh ``weights``, repeating, and share
    ``share`` times all words; no target passes ``most`` times its source's
    size, and what is cut off goes to the others by weight.  If the sources
    are taken in the order in which they fill up, the level to which all are
    filled is the greatest that any of them sees left for itself and those
    after it.  One row per source, so one task holds them all.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    everything = Window.partitionBy()
    weighed = (
        sources.withColumn("weight", F.get(cycle, place % len(weights)))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return weighed.withColumn("level", level).select(
        "source_key", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source_key, key, size) of ``docs`` (doc_id, text, source, ...)."""
    return docs.select(
        "doc_id", _source_key("source").alias("source_key"), _random_key("doc_id", "text").alias("key"), word_count("text").alias("size")
    )


def mixing_plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How often each source is taken: source_key, source_size, target, epochs, last_key.

    Every document is taken ``epochs`` times, those whose key is at most
    ``last_key`` once more.  ``sizes``: as :func:`measured` returns, stored.
    """
    ranges = max(1, round(sizes.count() ** 0.5))  # as many ranges as rows in each
    part = F.shiftright(F.col("key") * ranges, KEY_BITS)
    by_range = stored(sizes.groupBy("source_key", part.alias("part")).agg(F.sum("size").alias("part_size")), "key-ranges")
    totals = by_range.groupBy("source_key").agg(F.sum("part_size").alias("source_size"))
    targets = stored(
        source_targets(totals, weights, share, most)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "source-targets",
    )
    running = F.sum("part_size").over(Window.partitionBy("source_key").orderBy("part"))
    ends_in = (
        by_range.withColumn("before", running - F.col("part_size"))
        .join(targets.select("source_key", "rest"), "source_key")
        .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("part_size")))
    )
    in_order = Window.partitionBy("source_key").orderBy("key", "doc_id", "size")
    edge = (
        sizes.withColumn("part", part)
        .join(ends_in.drop("part_size"), ["source_key", "part"])
        .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
    )
    # a budget that ends within a document takes it if more than half of it fits
    cuts = edge.groupBy("source_key").agg(
        F.coalesce(F.max(F.when(F.col("middle") < F.col("rest"), F.col("key"))), F.min("key") - 1).alias("last_key")
    )
    plan = targets.drop("rest").join(cuts, "source_key", "left").withColumn("last_key", F.coalesce("last_key", F.lit(-1)))
    return stored(plan, "mixing-plan")  # its size is then known, so that a short plan is sent to the documents


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``docs``: (doc_id, text, source, ...).  Returns one row per input row:
    doc_id, size (words), source_size, target (its source's), copies.  A null
    source is a source of its own; texts without words have size 0.  The same
    documents give the same mix, in whatever order they come.
    """
    sizes = stored(measured(docs), "document-sizes")
    plan = mixing_plan(sizes, weights, share, most)
    copies = F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("long")
    return sizes.join(plan, "source_key").select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns.

    Texts are not shuffled: a document's key against its source's last key
    tells how often it is taken.
    """
    plan = mixing_plan(stored(measured(docs), "document-sizes"), weights, share, most)
    plan = plan.select(F.col("source_key").alias("_source_key"), "epochs", "last_key")
    copies = F.col("_plan.epochs") + (_random_key("_doc.doc_id", "_doc.text") <= F.col("_plan.last_key")).cast("long")
    joined = docs.alias("_doc").join(plan.alias("_plan"), _source_key("_doc.source") == F.col("_plan._source_key"))
    times = F.array_repeat(F.lit(True), copies.cast("int"))
    return joined.select(F.struct("_doc.*").alias("doc"), F.explode(times)).select("doc.*")
