"""Versioned lookup snapshots, their differences, and CSV export.

A snapshot is a Parquet table in its own ``version=N`` folder.  Publishing
never overwrites: it takes the next free number and fails if that folder
exists.  Parquet keeps nulls, empty strings, leading zeros and spaces as they
are, which a CSV round trip would not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townstamp.operators.matching import KEY
from townstamp.sources.tables import LOOKUP_COLUMNS, LOOKUP_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, home: str, finished: bool = True) -> list[int]:
    """Snapshot numbers under ``home``, ascending: those fully written, or all that were begun."""
    fs, hpath = _fs(spark, home)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("version=") and (not finished or fs.exists(st.getPath().suffix("/_SUCCESS"))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def publish_snapshot(
    lookup: DataFrame, home: str, beside: dict[str, DataFrame] | None = None, above: int = 0
) -> tuple[int, DataFrame]:
    """Write ``lookup`` as the next snapshot version and return it read back.

    The version gets a number greater than ``above`` and all begun before.  One
    whose writing was interrupted keeps its number and is never read.  Tables
    ``beside`` the lookup, by name, are written first, so a readable version has
    them all (see :func:`read_beside`).
    """
    spark = lookup.sparkSession
    home, beside = home.rstrip("/"), beside or {}
    folders = [home, *[f"{home}/{name}" for name in beside]]
    version = 1 + max(above, *[n for folder in folders for n in [0, *list_versions(spark, folder, finished=False)]])
    for name, table in beside.items():
        table.write.mode("errorifexists").parquet(f"{home}/{name}/version={version}")
    lookup.select(*LOOKUP_COLUMNS).write.mode("errorifexists").parquet(f"{home}/version={version}")
    return version, read_snapshot(spark, home, version)


def read_beside(spark: SparkSession, home: str, name: str, version: int) -> DataFrame:
    """The table ``name`` that was published with a snapshot version."""
    return spark.read.parquet(f"{home.rstrip('/')}/{name}/version={version}")


def read_snapshot(spark: SparkSession, home: str, version: int | None = None) -> DataFrame:
    """Restore one snapshot (the latest by default) without replaying any stage."""
    if version is None:
        versions = list_versions(spark, home)
        if not versions:
            raise FileNotFoundError(f"no snapshot under {home}")
        version = versions[-1]
    return spark.read.schema(LOOKUP_SCHEMA).parquet(f"{home.rstrip('/')}/version={version}")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two lookup versions.

    Each side is reduced to one row per key carrying a sorted array of its
    row values, so the comparison is a multiset comparison with nulls equal.
    """
    vals = ["county", "cityname", "citycode", "citydisplayname", "notes", "match_rule"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*KEY).agg(
            F.sort_array(F.collect_list(F.struct(*vals))).alias(f"{tag}_vals"),
            F.min("citycode").alias(f"{tag}_citycode"),
            F.count(F.lit(1)).alias(f"{tag}_rows"),
        )

    j = side(old, "old").join(side(new, "new"), on=KEY, how="full_outer")
    change = (
        F.when(F.col("old_rows").isNull(), F.lit("added"))
        .when(F.col("new_rows").isNull(), F.lit("removed"))
        .when(~F.col("old_vals").eqNullSafe(F.col("new_vals")), F.lit("changed"))
    )
    return j.select(
        *KEY,
        change.alias("change"),
        "old_citycode",
        "new_citycode",
        F.coalesce(F.col("old_rows"), F.lit(0)).cast("long").alias("old_rows"),
        F.coalesce(F.col("new_rows"), F.lit(0)).cast("long").alias("new_rows"),
    ).where(F.col("change").isNotNull())


MISSES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("stateabbr", "county", "countyfipscode", "their_cityname", "dot_cityname", "dot_citycode", "their_note")
    ]
)


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as one headed CSV file in ``folder``; spaces and zeros kept.

    Fields with a comma or quote are quoted, a null is an empty field and an
    empty string is written as ``""`` so the two stay apart when read back.
    """
    (
        df.repartition(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(folder)
    )
    return folder


def read_csv_text(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back as text, nulls as null and empty strings as empty."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(folder)
        .select(*[F.when(F.col(c) == "\u0000", None).otherwise(F.col(c)).alias(c) for c in schema.fieldNames()])
    )
