"""Work folders: stages resume without rewriting, broadcasts only under their size bound."""

from __future__ import annotations

import os

from townstamp.sources.workspace import is_complete, materialize, new_run_dir, sized_broadcast, work_root


def _plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_materialize_resumes_a_finished_stage(spark, tmp_folder):
    path = os.path.join(tmp_folder, "stage")
    first = materialize(spark.range(5), path)
    assert is_complete(spark, path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    stamps = [os.path.getmtime(os.path.join(path, f)) for f in files]
    again = materialize(spark.range(7), path)  # a resumed run keeps the finished table
    assert again.count() == first.count() == 5
    assert [os.path.getmtime(os.path.join(path, f)) for f in files] == stamps
    fresh = materialize(spark.range(7), path, resume=False)
    assert fresh.count() == 7


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(3)
    assert "broadcast" in _plan(sized_broadcast(small, max_rows=10)).lower()
    assert "broadcast" not in _plan(sized_broadcast(small, max_rows=2)).lower()


def test_run_folders_live_under_the_session_work_folder(spark):
    root = work_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
