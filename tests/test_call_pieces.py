"""Call files that arrive in pieces: the same rows as loading them whole, and late lines set aside."""

from __future__ import annotations

import random

from cohortlens.schemas import CALL_ROWS_SCHEMA
from cohortlens.streaming.call_pieces import complete_files, read_late, read_loaded, start_piece_ingestion
from cohortlens.streaming.ingest_stream import quality_rows_of_batch
from helpers import data_dir, diff_rows


def lines_of(spark, files: int):
    rows = spark.read.parquet(f"{data_dir('odd')}/call_rows.parquet")
    paths = [r.path for r in rows.select("path").distinct().orderBy("path").limit(files).collect()]
    return rows.filter(rows.path.isin(paths)).select(*[f.name for f in CALL_ROWS_SCHEMA]).collect()


def land(spark, rows, path):
    spark.createDataFrame(rows, CALL_ROWS_SCHEMA).coalesce(1).write.parquet(path)


def test_pieces_in_any_order_equal_whole_files(spark, scratch):
    rows = lines_of(spark, 6)
    random.Random(1).shuffle(rows)
    cuts = [0, len(rows) // 5, len(rows) // 2, len(rows)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        land(spark, rows[max(0, a - 20):b], f"{scratch}/in/{i}")  # twenty lines come twice
        start_piece_ingestion(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/t", idle_seconds=3600).awaitTermination()
        assert read_loaded(spark, f"{scratch}/t").count() == 0
    whole = quality_rows_of_batch(spark.createDataFrame(rows, CALL_ROWS_SCHEMA)).collect()
    for _ in range(2):  # completing again changes nothing
        complete_files(spark, f"{scratch}/t")
        assert whole and not diff_rows(read_loaded(spark, f"{scratch}/t").collect(), whole)
    assert read_late(spark, f"{scratch}/t").count() == 0


def test_lines_after_completion_are_set_aside(spark, scratch):
    rows = sorted(lines_of(spark, 4), key=lambda r: r.path)
    old = {r.path for r in rows[:len(rows) // 2]}
    first, late, other = [r for r in rows if r.path in old][10:], [r for r in rows if r.path in old][:10], [r for r in rows if r.path not in old]
    for i, part in enumerate((first, late + other)):
        land(spark, part, f"{scratch}/in/{i}")
        start_piece_ingestion(spark, f"{scratch}/in/*/*.parquet", f"{scratch}/t", idle_seconds=0).awaitTermination()
    complete_files(spark, f"{scratch}/t")
    assert not diff_rows(read_late(spark, f"{scratch}/t").collect(), late)
    assert not diff_rows(read_loaded(spark, f"{scratch}/t").collect(), quality_rows_of_batch(spark.createDataFrame(first + other, CALL_ROWS_SCHEMA)).collect())
