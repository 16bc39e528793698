"""Streams resumed after a stop, ingestion with quarantine, snapshot and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import functions as F

from tests.conftest import rows_of
from townstamp.operators.listings import current_listings
from townstamp.sources import snapshots
from townstamp.sources.current import CurrentTable
from townstamp.sources.tables import LISTINGS_SCHEMA, LOOKUP_SCHEMA
from townstamp.streaming import feed


def _parquet_files(folder: str) -> set[str]:
    return {os.path.join(root, f) for root, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def _split_feed(src_table: str, folder: str) -> list[str]:
    """Write the feed as two files, older rows first (the stream reads oldest file first)."""
    t = pq.read_table(src_table).sort_by("ingested_at")
    half = t.num_rows // 2
    paths = []
    for i, part in enumerate((t.slice(0, half), t.slice(half))):
        path = os.path.join(folder, f"part-{i}.parquet")
        paths.append((path, part))
    return paths


def test_stream_current_listings_resumes(spark, sf0001, tmp_folder):
    src = os.path.join(tmp_folder, "src")
    os.makedirs(src)
    out = os.path.join(tmp_folder, "out")
    (p0, t0), (p1, t1) = _split_feed(f"{sf0001}/listings.parquet", src)
    pq.write_table(t0, p0)
    first = feed.stream_current_listings(spark, src, out)
    assert first.count() > 0
    pq.write_table(t1, p1)
    os.utime(p1, (os.path.getmtime(p0) + 10, os.path.getmtime(p0) + 10))
    final = feed.stream_current_listings(spark, src, out)
    again = feed.stream_current_listings(spark, src, out)
    want = current_listings(spark.read.schema(LISTINGS_SCHEMA).parquet(f"{sf0001}/listings.parquet"))
    assert Counter(rows_of(final)) == Counter(rows_of(want))
    assert Counter(rows_of(again)) == Counter(rows_of(want))


def test_stream_stamp_restart_adds_nothing_twice(spark, sf0001, tmp_folder):
    keys = spark.createDataFrame([], "stateabbr string, countyfipscode string, citynamenorm string, citycode string")
    src = os.path.join(tmp_folder, "src")
    os.makedirs(src)
    out = os.path.join(tmp_folder, "out")
    (p0, t0), (p1, t1) = _split_feed(f"{sf0001}/listings.parquet", src)
    pq.write_table(t0, p0)
    assert feed.stream_stamp_listings(spark, src, keys, out).count() == t0.num_rows
    pq.write_table(t1, p1)
    assert feed.stream_stamp_listings(spark, src, keys, out).count() == t0.num_rows + t1.num_rows
    assert feed.stream_stamp_listings(spark, src, keys, out).count() == t0.num_rows + t1.num_rows


def test_ingest_quarantines_bad_rows_once(spark, tmp_folder):
    # made-up listing rows, some deliberately invalid
    t = dt.datetime(2024, 5, 1, 12, 0)
    rows = [
        (1, t, t + dt.timedelta(minutes=5), "PA", "42001", None, "ELM", "19000", "Residential", "Active", 10, "HUB", False, False, True),
        (1, t, t + dt.timedelta(minutes=5), "PA", "42001", None, "ELM", "19000", "Residential", "Active", 10, "HUB", False, False, True),
        (None, t, t, "PA", "42001", None, "ELM", None, None, None, None, None, None, None, None),
        (3, t, t - dt.timedelta(days=1), "PA", "42001", None, "ELM", None, None, None, None, None, None, None, None),
        (4, t, t, "PA", "4201", None, "ELM", None, None, None, None, None, None, None, None),
        (5, t, t, "pa", "42001", None, "ELM", None, None, None, None, None, None, None, None),
        (6, t, t, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    src = os.path.join(tmp_folder, "src")
    spark.createDataFrame(rows, LISTINGS_SCHEMA).coalesce(1).write.parquet(src)
    out = os.path.join(tmp_folder, "out")
    bronze = feed.ingest_listings(spark, src, out)
    assert sorted(r.listing_id for r in bronze.collect()) == [1, 1, 6]
    reasons = Counter(r.reason for r in feed.read_quarantine(spark, out).collect())
    assert reasons == Counter({"missing listing_id": 1, "ingested before modified": 1,
                               "bad countyfipscode": 1, "bad stateorprovince": 1})
    assert feed.ingest_listings(spark, src, out).count() == 3


class Plans:
    """Keeps the physical plan of each query that ends."""

    def __init__(self):
        self.seen = []

    def onSuccess(self, name, execution, duration):
        self.seen.append(execution.executedPlan().toString())

    def onFailure(self, name, execution, error):
        pass

    class Java:
        implements = ["org.apache.spark.sql.util.QueryExecutionListener"]


def plans_of(spark, run):
    """Physical plans of all queries that ``run`` starts."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    plans, manager = Plans(), spark._jsparkSession.listenerManager()
    manager.register(plans)
    try:
        run()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        manager.unregister(plans)
    return plans.seen


def test_ingest_does_not_sort_its_rows(spark, sf0001, tmp_folder):
    plans = plans_of(spark, lambda: feed.ingest_listings(spark, f"{sf0001}/listings.parquet", f"{tmp_folder}/out"))
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p]
    assert writes and not any("Sort" in p for p in writes)


def test_current_table_merge_is_order_free_and_idempotent(spark, sf0001, tmp_folder):
    raw = spark.read.schema(LISTINGS_SCHEMA).parquet(f"{sf0001}/listings.parquet")
    a = raw.where(F.col("ingested_at") < F.lit("2023-01-01"))
    b = raw.where(F.col("ingested_at") >= F.lit("2023-01-01"))
    t1 = CurrentTable(spark, os.path.join(tmp_folder, "t1"))
    t1.merge(b)
    t1.merge(a)
    t1.merge(a)
    want = Counter(rows_of(current_listings(raw)))
    assert Counter(rows_of(t1.read())) == want


def test_a_small_batch_rewrites_only_its_parts(spark, sf0001, tmp_folder):
    raw = spark.read.schema(LISTINGS_SCHEMA).parquet(f"{sf0001}/listings.parquet")
    table = CurrentTable(spark, os.path.join(tmp_folder, "table"), parts=8)
    table.merge(raw, 1)
    before, rows = table.files(), Counter(rows_of(table.read()))
    some = raw.where(F.col("listing_id") == raw.first()["listing_id"]).withColumn("modified_at", F.lit(dt.datetime(2030, 1, 1)))
    table.merge(some, 2)
    after = table.files()
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    assert sum((Counter(rows_of(table.read())) - rows).values()) == 1
    table.merge(raw.limit(0), 2)  # a replayed batch is not merged again
    assert table.files() == after


def test_snapshot_round_trip_keeps_text_exactly(spark, tmp_folder):
    # made-up lookup rows with awkward text
    rows = [
        ("PA", "01001", "A", " ELM", " ELM", "0010", None, "", None),
        ("PA", "01001", "A", "", "", None, "X  (Y, PA)", "a | b", "load_place_lookup"),
        ("PA", "01001", "A", "ELM  PARK", "ELM PARK", "0020", "", None, None),
    ]
    lk = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    home = os.path.join(tmp_folder, "snap")
    v1, back1 = snapshots.publish_snapshot(lk, home)
    v2, back2 = snapshots.publish_snapshot(lk.limit(1), home)
    assert (v1, v2) == (1, 2)
    assert Counter(rows_of(back1)) == Counter(rows)
    assert snapshots.read_snapshot(spark, home, 1).count() == 3
    diff = snapshots.snapshot_diff(back1, back2)
    assert {r.change for r in diff.collect()} == {"removed"}


def test_publishing_goes_on_after_an_interrupted_write(spark, tmp_folder):
    home = os.path.join(tmp_folder, "snap")
    lk = spark.createDataFrame([("QA", "76001", "REED", "LODE", "LODE", "0010", None, None, None)], LOOKUP_SCHEMA)
    assert snapshots.publish_snapshot(lk, home)[0] == 1
    os.makedirs(os.path.join(home, "version=2"))  # begun, never finished
    assert snapshots.publish_snapshot(lk, home)[0] == 3
    assert snapshots.list_versions(spark, home) == [1, 3]


def test_csv_export_round_trip(spark, tmp_folder):
    rows = [
        ("QA", "REED", "76001", "KILN HEIGHTS", "KILN HTS", "0045", None),
        ("QB", "MOSS, CITY", "77013", " BOG  END", 'BOG "END"', "0046", ""),
    ]
    df = spark.createDataFrame(rows, snapshots.MISSES_SCHEMA)
    folder = os.path.join(tmp_folder, "csv")
    snapshots.export_csv(df, folder)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(folder, files[0]), encoding="utf-8").read()
    assert text.splitlines()[0] == "stateabbr,county,countyfipscode,their_cityname,dot_cityname,dot_citycode,their_note"
    assert Counter(rows_of(snapshots.read_csv_text(spark, folder, snapshots.MISSES_SCHEMA))) == Counter(rows)


def test_snapshot_diff_compares_multisets_with_nulls(spark):
    base = [
        ("PA", "01001", "A", "ELM", "ELM", None, None, None, None),
        ("PA", "01001", "A", "OAK", "OAK", "0010", None, "n", "r"),
        ("PA", "01001", "A", "OAK", "OAK", "0011", None, "n", "r"),
        ("PA", "01001", "A", "ASH", "ASH", "0020", None, None, None),
    ]
    new = [
        ("PA", "01001", "A", "ELM", "ELM", None, None, None, None),       # unchanged, nulls equal
        ("PA", "01001", "A", "OAK", "OAK", "0011", None, "n", "r"),
        ("PA", "01001", "A", "OAK", "OAK", "0010", None, "n", "r"),       # same multiset, other order
        ("PA", "01001", "A", "ASH", "ASH", "0020", None, "x", None),      # changed note
        ("PA", "01001", "A", "FIR", "FIR", "0030", None, None, None),     # added
    ]
    old_df = spark.createDataFrame(base, LOOKUP_SCHEMA)
    new_df = spark.createDataFrame(new, LOOKUP_SCHEMA)
    got = {r.citynamenorm: (r.change, r.old_citycode, r.new_citycode, r.old_rows, r.new_rows)
           for r in snapshots.snapshot_diff(old_df, new_df).collect()}
    assert got == {"ASH": ("changed", "0020", "0020", 1, 1), "FIR": ("added", None, "0030", 0, 1)}
