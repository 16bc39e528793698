"""Where jobs write their intermediate and published tables.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), so a lost executor never
loses a finished stage: a stage is a Parquet table plus Spark's ``_SUCCESS``
marker, and a rerun with the same run folder resumes after the last one.
Only when the session names no such folder is one set up under the SQL
warehouse folder.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "townstamp"

# Largest row count a small side may have before it is broadcast.  Lookup-sized
# tables grow with the region covered, not with listing volume; beyond this the
# planner keeps a shuffled join and adaptive execution handles skew.
BROADCAST_MAX_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared work folder, creating the checkpoint setting only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and urlparse(warehouse).scheme in ("", "file"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = posixpath.join(warehouse, "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/{job}/{uuid.uuid4().hex}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written (Spark's commit marker is present)."""
    return _exists(spark, f"{path}/_SUCCESS")


def bind_run(spark: SparkSession, run_dir: str, settings: dict[str, str]) -> None:
    """Tie a run folder to what the run reads, so that its stages are never reused for anything else.

    ``settings`` holds the run's inputs and parameters; of those that are paths
    of files or folders, the size and the time of the last change count too.
    Raises ValueError if the folder belongs to a run with other settings.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def state(value: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(value)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return value
        files = fs.listStatus(path)
        return f"{value} {fs.getContentSummary(path).getLength()} {max((f.getModificationTime() for f in files), default=0)}"

    now = {k: state(v) if "/" in v else v for k, v in settings.items()}
    record = f"{run_dir}/_settings"
    if is_complete(spark, record):
        then = {r["name"]: r["value"] for r in spark.read.parquet(record).collect()}
        if then != now:
            raise ValueError(f"{run_dir} holds stages of other inputs; take a new folder")
    else:
        spark.createDataFrame(list(now.items()), "name string, value string").write.mode("overwrite").parquet(record)


def materialize(df: DataFrame, path: str, resume: bool = True) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back, cutting the lineage.

    With ``resume`` a table that is already complete at ``path`` is reused,
    which is how a stopped multi-stage run picks up after its last stage.
    """
    spark = df.sparkSession
    if not (resume and is_complete(spark, path)):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The count is cheap because callers pass materialized, lookup-sized tables.
    Above the bound the hint is withheld and the join is planned normally.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
