"""Streaming jobs over the listing feed.

The feed is read with the declared schema as a file stream.  Every job keeps its progress in a checkpoint folder, so stopping and
restarting it resumes after the last committed micro-batch, and its sink is
exactly-once: either Spark's file sink (which commits files through its own
log) or a ``foreachBatch`` writer that overwrites one folder per batch id, so
a replayed batch replaces itself instead of adding rows twice.

Aggregates whose result must not depend on arrival order (latest versions,
daily counts, first-seen times) are computed over the committed rows with a
batch aggregate, so rows that arrive any number of days late still count in
their own day.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.functions.keys import clean_key
from townstamp.operators.listings import DEFAULT_SCOPE, Scope, in_scope, utc_date
from townstamp.operators.matching import stamp
from townstamp.sources.current import CurrentTable
from townstamp.sources.tables import LISTING_COLUMNS, LISTINGS_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def listing_stream(spark: SparkSession, path: str, bytes_per_trigger: str | None = None) -> DataFrame:
    """The listing files under ``path`` (or the one file ``path``) as a stream.

    A micro-batch takes all files that wait, or about ``bytes_per_trigger`` (such as "500g") of them.
    """
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_file(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_current_listings(spark: SparkSession, source: str, out: str, bytes_per_trigger: str | None = None) -> DataFrame:
    """Merge each micro-batch into the current-listings table; returns the table.

    The table itself is the only state that is kept.  A batch carries its
    number, so one that is replayed after a stop changes nothing.
    """
    table = CurrentTable(spark, f"{out}/table")
    stream = listing_stream(spark, source, bytes_per_trigger).writeStream
    _run(stream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id + 1)), f"{out}/_checkpoint")
    return table.read()


STAMPED_STREAM_COLUMNS = [
    "listing_id",
    "modified_at",
    "ingested_at",
    "stateorprovince",
    "countyfipscode",
    "postalcity",
    "citynamenorm",
    "citycode",
]


def stream_stamp_listings(spark: SparkSession, source: str, keys: DataFrame, out: str,
                          columns: list[str] | None = None, bytes_per_trigger: str | None = None) -> DataFrame:
    """Stamp every arriving row against a fixed key table; returns the committed rows.

    A stream-static join against the (broadcast) key table, written by the
    exactly-once file sink.
    """
    cols = columns or STAMPED_STREAM_COLUMNS
    rows = stamp(listing_stream(spark, source, bytes_per_trigger), keys).select(*cols)
    _run(rows.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows").select(*cols)


def stream_place_daily_changes(spark: SparkSession, source: str, keys: DataFrame, out: str,
                               bytes_per_trigger: str | None = None) -> DataFrame:
    """Listing changes per place and UTC day of modification, late rows included.

    Stamped rows are committed by the stream; the counts are then an exact
    aggregate over them (exact repeats once), first per distinct row, then
    per (state, code, day).
    """
    stamped = stream_stamp_listings(
        spark, source, keys, out, columns=[*LISTING_COLUMNS, "citynamenorm", "citycode"], bytes_per_trigger=bytes_per_trigger
    ).where(F.col("citycode").isNotNull())
    distinct_rows = stamped.groupBy(*LISTING_COLUMNS, "citycode").agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(
        F.col("stateorprovince").alias("stateabbr"), "citycode", utc_date("modified_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("listing_id").alias("listings"))


def stream_new_gaps(spark: SparkSession, source: str, lookup_keys: DataFrame, out: str,
                    scope: Scope = DEFAULT_SCOPE, bytes_per_trigger: str | None = None) -> DataFrame:
    """Combinations the lookup lacks, as they stream in, with when each was first seen.

    ``lookup_keys`` is the distinct (stateabbr, countyfipscode, citynamenorm)
    of the lookup.  In-scope rows without a lookup key are committed by the
    stream; first-seen times and row counts are exact aggregates over them.
    """
    keys = lookup_keys.select(
        F.col("stateabbr").alias("_s"), F.col("countyfipscode").alias("_c"), F.col("citynamenorm").alias("_n"),
        F.lit(True).alias("_present"),
    )
    rows = listing_stream(spark, source, bytes_per_trigger).where(in_scope(scope)).withColumn("citynamenorm", clean_key("postalcity"))
    cond = (
        (rows["stateorprovince"] == keys["_s"])
        & (rows["countyfipscode"] == keys["_c"])
        & (rows["citynamenorm"] == keys["_n"])
    )
    gaps = rows.join(keys, cond, "left").where(F.col("_present").isNull()).select(*LISTING_COLUMNS, "citynamenorm")
    _run(gaps.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"), f"{out}/_checkpoint")
    committed = spark.read.parquet(f"{out}/rows")
    distinct_rows = committed.groupBy(*LISTING_COLUMNS, "citynamenorm").agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(
        F.col("stateorprovince").alias("stateabbr"), "countyfipscode", "citynamenorm"
    ).agg(F.min("ingested_at").alias("first_seen"), F.count(F.lit(1)).alias("rows"))


# Validation rules of the bronze table, checked in this order; the first
# failing rule is the quarantine reason.
def _invalid_reason():
    c = F.col
    return (
        F.when(c("listing_id").isNull(), F.lit("missing listing_id"))
        .when(c("modified_at").isNull(), F.lit("missing modified_at"))
        .when(c("ingested_at").isNull(), F.lit("missing ingested_at"))
        .when(c("ingested_at") < c("modified_at"), F.lit("ingested before modified"))
        .when(c("countyfipscode").isNotNull() & ~c("countyfipscode").rlike("^[0-9]{5}\\z"), F.lit("bad countyfipscode"))
        .when(c("stateorprovince").isNotNull() & ~c("stateorprovince").rlike("^[A-Z]{2}\\z"), F.lit("bad stateorprovince"))
    )


def ingest_listings(spark: SparkSession, source: str, out: str, bytes_per_trigger: str | None = None) -> DataFrame:
    """Validate raw listing files into a bronze table and a quarantine; returns bronze.

    Each micro-batch is written once, to ``checked/batch=N``, with its valid
    rows under ``valid=true`` and the others, with the reason, under
    ``valid=false``.  A replayed batch overwrites its own folder, and the
    stream's checkpoint never hands a finished file out again.  A task keeps
    the files of both kinds open, so that it need not sort its rows by kind.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")  # the stream has a session of its own
        checked = batch.withColumn("reason", _invalid_reason()).withColumn("valid", F.col("reason").isNull())
        checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/checked/batch={batch_id}")

    _run(listing_stream(spark, source, bytes_per_trigger).writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return _checked(spark, out).where("valid").select(*LISTING_COLUMNS)


def _checked(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{LISTINGS_SCHEMA.toDDL()}, reason string, batch long, valid boolean").parquet(f"{out}/checked")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rows that failed validation, with the reason."""
    return _checked(spark, out).where("NOT valid").drop("valid")
