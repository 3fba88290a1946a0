"""Whole jobs: resuming, streaming, approximate counts, plan shape and split independence."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.dedup import keep_first_of_few
from cohortlens.plans import cohort, ingest
from cohortlens.session import METHOD_BYTES, compiled_methods, even_scans, unsorted_folders
from cohortlens.sources.tables import read_table
from cohortlens.streaming.ingest_stream import read_stream_table, start_call_ingestion
from helpers import data_dir, diff_rows

RELEASE = "2024-04-04"


def _calls(spark, scale="sf0.001"):
    return read_table(spark, data_dir(scale), "call_rows")


def test_resume_equals_uninterrupted(spark, scratch):
    calls = _calls(spark, "odd")
    full = ingest.ingest_calls(calls, RELEASE)
    ingest.save_stage(ingest.concatenated_calls(calls), f"{scratch}/one")
    from_one = ingest.ingest_calls(None, RELEASE, resume_from=f"{scratch}/one", resume_stage=ingest.STAGE_ONE,
                                   save_stage_two=f"{scratch}/two")
    from_two = ingest.ingest_calls(None, RELEASE, resume_from=f"{scratch}/two", resume_stage=ingest.STAGE_TWO)
    for name in ("calidades", "variantes", "clinvar"):
        expected = getattr(full, name).collect()
        assert not diff_rows(getattr(from_one, name).collect(), expected), name
        assert not diff_rows(getattr(from_two, name).collect(), expected), name


def test_stream_equals_batch_after_restarts(spark, scratch):
    calls = _calls(spark, "odd")
    landing, table, progress = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/progress"
    for wave in range(3):
        part = calls.filter(F.pmod(F.xxhash64("path"), F.lit(3)) == wave)
        part.repartition(3, "path").write.parquet(f"{landing}/wave_{wave}")
        start_call_ingestion(spark, f"{landing}/*/*.parquet", table, progress, max_files_per_trigger=1).awaitTermination()
    start_call_ingestion(spark, f"{landing}/*/*.parquet", table, progress).awaitTermination()
    expected = ingest.ingest_calls(calls, RELEASE).calidades.collect()
    assert not diff_rows(read_stream_table(spark, table).collect(), expected)


def test_approx_counts_within_five_percent(spark):
    approx = jobs.approx_carrier_counts(spark, data_dir("sf0.001"))
    exact = cohort.design_carrier_counts(ingest.ingest_calls(_calls(spark), RELEASE).calidades)
    keys = ["id_diseno", "ref_build", "cromosoma", "posicion", "referencia", "alternativo"]
    joined = approx.join(exact, keys, "full_outer").collect()
    assert joined
    for r in joined:
        assert r.carriers is not None and r.cantidad_pacientes is not None
        assert abs(r.carriers - r.cantidad_pacientes) <= 0.05 * r.cantidad_pacientes


def test_no_python_in_plans(spark):
    df = jobs.population_frequency(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_cohort_reads_only_its_designs(spark):
    df = jobs.cohort_calls(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull(id_diseno" in plan


def test_results_do_not_depend_on_partitioning(spark):
    calls = _calls(spark, "odd")
    baseline = ingest.ingest_calls(calls, RELEASE).variantes.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = ingest.ingest_calls(calls.repartition(7), RELEASE).variantes.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not diff_rows(shuffled, baseline)


def test_hot_record_keeps_first_line(spark):
    # Made-up call rows: one record repeated many times in one file with different genes.
    base = _calls(spark).limit(1).collect()[0].asDict()
    rows = []
    for i in range(2000):
        r = dict(base)
        r["line_no"] = 10_000 - i
        r["SNPEFF_GENE_ID"] = f"G{i}"
        rows.append(r)
    df = spark.createDataFrame(rows, _calls(spark).schema).repartition(8)
    out = ingest.concatenated_calls(df).collect()
    assert len(out) == 1
    assert out[0].line_no == 10_000 - 1999 and out[0].SNPEFF_GENE_ID == "G1999"


def test_full_cycle_second_pass_changes_nothing(spark):
    df = jobs.full_warehouse_cycle(spark, data_dir("sf0.001")).collect()
    by = {(r.cycle, r.table_name): r for r in df}
    for (cycle, name), r in by.items():
        if cycle == 2:
            first = by[(1, name)]
            assert (r.rows, r.column_violations, r.key_violations, r.orphan_rows) == \
                (first.rows, first.column_violations, first.key_violations, first.orphan_rows)
    for name in ("calidades", "corrida", "paciente", "diseno", "reporte_clinvar"):
        assert by[(1, name)].key_violations == 0 and by[(1, name)].orphan_rows == 0


def test_dedup_limits_groups_before_the_shuffle(spark):
    plan = ingest.concatenated_calls(_calls(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_large_tables_move_only_repeated_records(spark, scratch):
    _calls(spark, "odd").repartition(8).write.parquet(f"{scratch}/calls")
    calls = spark.read.parquet(f"{scratch}/calls")
    single = ingest.concatenated_calls(calls)
    parts = single._jdf.queryExecution().optimizedPlan().children()
    assert parts.size() == 2 and "Window" not in parts.apply(0).toString() and "Window" in parts.apply(1).toString()
    expected = ingest.tag_with_sample(ingest.dedup_calls(ingest.null_missing_text(calls))).select(*single.columns)
    assert not diff_rows(single.collect(), expected.collect())


def test_first_of_few_equals_first(spark):
    # Made-up keys: nulls, copies of whole rows, and keys that differ only in which part is null.
    rows = [("a", None, 3, "x"), ("a", None, 2, "y"), ("a", None, 2, "y"), (None, "a", 1, "z"), (None, None, 5, "n"), (None, None, 4, "m"), ("b", "c", 1, "o")]
    df = spark.createDataFrame(rows, "k string, l string, line int, text string")
    expected = [("a", None, 2, "y"), (None, "a", 1, "z"), (None, None, 4, "m"), ("b", "c", 1, "o")]
    for most in (10, 0):
        assert not diff_rows(keep_first_of_few(df, ["k", "l"], ["line"], max_repeated=most).collect(), expected)


def test_saved_stages_run_as_compiled_methods(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with compiled_methods(spark):
        assert int(spark.conf.get(name)) <= 8000
    assert spark.conf.get(name) == before


def test_cleaning_a_large_table_fits_compiled_methods(spark):
    adaptive = "spark.sql.adaptive.enabled"
    cleaned = ingest.clean_calls(ingest.tag_with_sample(ingest.dedup_calls(ingest.null_missing_text(_calls(spark)), large=True)))
    plan, before = io.StringIO(), spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")  # otherwise the steps are put together only when they run
    try:
        with compiled_methods(spark), contextlib.redirect_stdout(plan):
            cleaned.explain("codegen")
    finally:
        spark.conf.set(adaptive, before)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) <= METHOD_BYTES


def test_small_files_are_dealt_out_by_size(spark, scratch):
    # Made-up rows: a few large files, which one task would read if the many small ones counted for as much.
    spark.range(4_000_000, numPartitions=4).write.parquet(f"{scratch}/t")
    spark.range(36, numPartitions=36).write.mode("append").parquet(f"{scratch}/t")

    def most_rows():
        return spark.read.parquet(f"{scratch}/t").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    before = most_rows()
    with even_scans(spark):
        assert most_rows() < before / 2


def test_folders_are_written_without_sorting(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        with unsorted_folders(spark):
            assert int(spark.conf.get(name)) > 0
        assert spark.conf.get(name) == "0"
    finally:
        spark.conf.set(name, before)


def test_carrier_counts_aggregate_map_side(spark):
    calidades = ingest.ingest_calls(_calls(spark), RELEASE).calidades
    plan = cohort.design_carrier_counts(calidades)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "HashAggregate" in plan
