"""Folders of saved stages are removed on request, and no others; their inputs are read in small scans."""

from __future__ import annotations

import os

from cohortlens import session
from cohortlens.operators.broadcast import spread
from cohortlens.plans.ingest import save_stage


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_only_own_work_dirs_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_work_dirs", [])  # other tests may still read theirs
    first, second, unused = (session.work_dir(spark, "numbers") for _ in range(3))
    other = first + "-of-another-process"
    for path in (first, second, other):
        spark.range(5).write.parquet(path)
    assert session.remove_work_dirs(spark) == 2
    assert not any(os.path.exists(local(path)) for path in (first, second, unused))
    assert spark.read.parquet(other).count() == 5
    assert session.remove_work_dirs(spark) == 0


def test_saved_stages_are_read_in_small_scans(spark, scratch, monkeypatch):
    numbers = spark.range(0, 400_000, 1, 1).selectExpr("id", "xxhash64(id) AS h")
    numbers.write.option("parquet.block.size", 65_536).parquet(f"{scratch}/in")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    monkeypatch.setattr(session, "SCAN_BYTES", 262_144)
    saved = save_stage(spark.read.parquet(f"{scratch}/in"), f"{scratch}/out")
    assert len(saved.inputFiles()) >= 12 and saved.count() == 400_000
    assert spark.conf.get(name) == before
    spread_out = spread(spark.read.parquet(f"{scratch}/in"), 12)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in spread_out


def test_sizes_are_read_in_any_unit():
    assert [session._size(text) for text in ("134217728b", "128m", "128MB", "1g", "64k", "100")] == [128 << 20, 128 << 20, 128 << 20, 1 << 30, 64 << 10, 100]
