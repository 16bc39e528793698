"""The current-listings table: every listing at its latest version.

Listings are dealt to parts by a hash of their id.  A merge writes the parts
that its batch touches as a new version and leaves all others where they are;
the table is the newest finished version of each part.  So a small batch
rewrites little, a half-written version is never read, and a batch that is
merged under its own number changes nothing when it is replayed.  Batches may
come in any order: the latest version of a listing wins, never the last arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.operators.listings import current_listings
from townstamp.sources.snapshots import _fs, list_versions
from townstamp.sources.tables import LISTING_COLUMNS, LISTINGS_SCHEMA


class CurrentTable:
    """A current-listings table under ``home``, dealt to ``parts`` parts when it is first written.

    A part should fit a few tasks: about a thousand parts for every 100 GB.
    """

    def __init__(self, spark: SparkSession, home: str, parts: int = 64) -> None:
        self.spark = spark
        self.home = home.rstrip("/")
        self.parts = parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("listing_id"), F.lit(self.parts)).cast("int").alias("part")

    def files(self) -> dict[int, str]:
        """The folder that holds each part now."""
        newest: dict[int, str] = {}
        for version in list_versions(self.spark, self.home):
            fs, path = _fs(self.spark, f"{self.home}/version={version}")
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith("part="):
                    newest[int(name.split("=", 1)[1])] = f"{self.home}/version={version}/{name}"
        return newest

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], LISTINGS_SCHEMA)
        return self.spark.read.schema(LISTINGS_SCHEMA).parquet(*folders)

    def read(self) -> DataFrame:
        return self._read(list(self.files().values()))

    def merge(self, batch: DataFrame, number: int | None = None) -> int:
        """Merge one batch of listing rows; returns its version number.

        A stream gives its batches their own ascending ``number``; one that was merged before is left out.
        """
        done = list_versions(self.spark, self.home)
        if number is None:
            number = (done[-1] if done else 0) + 1
        elif number in done:
            return number
        rows = batch.select(*LISTING_COLUMNS)
        touched = {r["part"] for r in rows.select(self._part()).distinct().collect()}  # at most one number per part
        old = self._read([folder for part, folder in self.files().items() if part in touched])
        merged = current_listings(old.unionByName(rows)).withColumn("part", self._part())
        merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.home}/version={number}")
        return number
