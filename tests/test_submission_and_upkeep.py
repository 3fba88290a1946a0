"""Submission choices, name lookups, loading rules and upserts on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cohortlens.operators import upkeep
from cohortlens.schemas import VK

NAMED = ("ref_build string, cromosoma string, posicion int, referencia string, alternativo string, tipo string, "
         "gen string, id_clinvar string, CLNHGVS string, cantidad_pacientes long, frecuencia long, CLNSIG string, "
         "variante string, HGVS string")


def _named(spark, rows):
    full = [("hg38", "1", pos, "A", "T", "SNP", gen, "1", "n", n, f, sig, "v", h) for pos, gen, n, f, sig, h in rows]
    return spark.createDataFrame(full, NAMED)


LOAD = "2024-05-01 00:00:00"


def test_load_patients(spark):
    # Made-up patient register rows for the test, rule-breaking ones included.
    rows = [("P1", "M", "x", "h"), ("P1", None, "y", "h"), ("P2", "Masculino", None, None), ("P3", "F", None, "h" * 26),
            ("P4", "F", "d", None)]
    patients = spark.createDataFrame(rows, "id_genomica string, sexo string, dx_presuntivo string, historia_clinica string")
    table, quarantine = upkeep.load_patients(patients, LOAD)
    got = {r.id_genomica: r.sexo for r in table.collect()}
    assert got == {"P1": None, "P4": "F"}
    assert {r.id_genomica for r in quarantine.collect()} == {"P2", "P3"}
    assert {r.created_at for r in table.collect()} == {dt.datetime(2024, 5, 1)}


def test_load_runs(spark):
    rows = [("R1", 1, dt.date(2020, 1, 2)), ("R1", 1, None), ("R1", 2, dt.date(2020, 1, 1)), ("R" * 31, 1, None)]
    runs = spark.createDataFrame(rows, "id_corrida string, id_diseno int, fecha date")
    table, quarantine = upkeep.load_runs(runs, LOAD)
    assert sorted((r.id_corrida, r.id_diseno, r.fecha) for r in table.collect()) == [
        ("R1", 1, None), ("R1", 2, dt.date(2020, 1, 1))]
    assert quarantine.count() == 1


VARIANTS = ("ref_build string, cromosoma string, posicion int, referencia string, alternativo string, tipo string, "
            "gen string, id_clinvar string, created_at timestamp")


def test_upsert_variants_is_idempotent(spark):
    stored = spark.createDataFrame([("hg38", "1", 1, "A", "T", "SNP", "G", "5", dt.datetime(2020, 1, 1))], VARIANTS)
    batch = spark.createDataFrame([("hg38", "1", 1, "A", "T", "SNP", "H", "0", None),
                                   ("hg38", "1", 2, "A", "T", "SNP", "H", "0", None)], VARIANTS)
    once = upkeep.upsert_keep_stored(stored, batch, VK, LOAD)
    twice = upkeep.upsert_keep_stored(once, batch, VK, LOAD)
    got = sorted((r.posicion, r.gen, r.created_at) for r in twice.collect())
    assert got == [(1, "G", dt.datetime(2020, 1, 1)), (2, "H", dt.datetime(2024, 5, 1))]


CLINVAR = "id_clinvar string, CLNSIG string, CLNHGVS string, clinvar_date date, last_update timestamp"


def test_upsert_clinvar_newer_wins(spark):
    stored = spark.createDataFrame([
        ("1", "Benign", "a", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)),
        ("2", "Benign", "b", dt.date(2024, 6, 1), dt.datetime(2024, 6, 2)),
        ("3", "Benign", "c", dt.date(2024, 4, 4), dt.datetime(2024, 4, 5)),
    ], CLINVAR)
    batch = spark.createDataFrame([
        ("1", "Pathogenic", "a", dt.date(2024, 4, 4), None),
        ("2", "Pathogenic", "b", dt.date(2024, 4, 4), None),
        ("3", "Pathogenic", "c", dt.date(2024, 4, 4), None),
        ("4", "Z", "d", dt.date(2024, 4, 4), None),
        ("4", "A", "d", dt.date(2024, 4, 4), None),
    ], CLINVAR)
    order = [F.col("CLNSIG").asc_nulls_first(), F.col("CLNHGVS").asc_nulls_first()]
    got = {r.id_clinvar: (r.CLNSIG, r.last_update) for r in
           upkeep.upsert_newer(stored, batch, "id_clinvar", "clinvar_date", LOAD, order).collect()}
    loaded = dt.datetime(2024, 5, 1)
    assert got == {"1": ("Pathogenic", loaded), "2": ("Benign", dt.datetime(2024, 6, 2)),
                   "3": ("Pathogenic", loaded), "4": ("A", loaded)}


def test_apply_clinvar_ids_ranks_numbers_first(spark):
    variants = spark.createDataFrame([("hg38", "1", p, "A", "T", "SNP", "G", "0", None) for p in (1, 2, 3)], VARIANTS)
    matches = spark.createDataFrame([
        ("hg38", "1", 1, "A", "T", "9"), ("hg38", "1", 1, "A", "T", "10"), ("hg38", "1", 1, "A", "T", "x"),
        ("hg38", "1", 2, "A", "T", "x"), ("hg38", "1", 9, "A", "T", "5"),
    ], "ref_build string, cromosoma string, posicion int, referencia string, alternativo string, id_clinvar string")
    got = {r.posicion: r.id_clinvar for r in upkeep.apply_clinvar_ids(variants, matches).collect()}
    assert got == {1: "10", 2: "x", 3: "0"}


def test_rule_checks(spark):
    tables = {
        "corrida": spark.createDataFrame([("R1", 1, None, None), ("R" * 31, 9, None, None)],
                                         "id_corrida string, id_diseno int, fecha date, created_at timestamp"),
        "diseno": spark.createDataFrame([(1, None, "E", 2020, "t", "p", "", None)],
                                        "id_diseno int, laboratorio string, empresa string, anio int, tech_sec string, "
                                        "tipo_sec string, genes string, created_at timestamp"),
    }
    counts = {(r.column_name, r.rule): r.rows for r in upkeep.column_violation_counts(tables["corrida"], "corrida").collect()}
    assert counts == {("id_corrida", "length"): 1}
    keys = upkeep.key_violations(tables["corrida"].unionByName(tables["corrida"]), "corrida").collect()
    assert sorted(r.key_text for r in keys) == ["R1|1", "R" * 31 + "|9"]
    orphans = upkeep.orphan_count(tables["corrida"], tables["diseno"], ["id_diseno"], ["id_diseno"]).first()
    assert orphans.orphans == 1


def test_frequency_export_round_trip(spark, scratch):
    from cohortlens.plans.cohort import FREQUENCY_COLUMNS, read_frequency_export, write_frequency_export
    rows = [("hg38", "1", 5, "A", "T", "SNP", None, "0", "Dummy", 3, 60, "Dummy"),
            ("hg38", "X", 9, "AT", "A", None, "G,H", "12", 'N "quoted"\tname', 5, 100, "Benign|other"),
            ("hg38", "2", 1, "C", "", "SNP", "", "7", "n", 5, 100, None)]
    schema = ("ref_build string, cromosoma string, posicion int, referencia string, alternativo string, tipo string, "
              "gen string, id_clinvar string, CLNHGVS string, cantidad_pacientes long, frecuencia long, CLNSIG string")
    df = spark.createDataFrame(rows, schema)
    out = f"{scratch}/export"
    write_frequency_export(df, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0].split("\t") == FREQUENCY_COLUMNS
    assert text[1].startswith("hg38\t2\t1\t") and text[3].startswith("hg38\t1\t5\t")
    back = read_frequency_export(spark, out).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_conform_table(spark):
    df = spark.createDataFrame([("R1", "3", "x")], "id_corrida string, id_diseno string, extra string")
    out = upkeep.conform_table(df, "corrida", LOAD)
    assert out.columns == ["id_corrida", "id_diseno", "fecha", "created_at"]
    assert tuple(out.first()) == ("R1", 3, None, dt.datetime(2024, 5, 1))


def test_splits_partition_their_input(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from cohortlens.operators.filters import SUBMITTABLE_SIGNIFICANCE, split_by_significance, split_unresolved

    labels = st.one_of(st.none(), st.sampled_from(list(SUBMITTABLE_SIGNIFICANCE) + ["Benign|other", "benign", ""]))
    names = st.one_of(st.none(), st.sampled_from(["", "NM_1:c.1A>T", " "]))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(labels, names), min_size=1, max_size=30))
    def check(rows):
        df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(rows)], "k int, CLNSIG string, HGVS string")
        for ok, bad in (split_by_significance(df), split_unresolved(df)):
            a, b = {r.k for r in ok.collect()}, {r.k for r in bad.collect()}
            assert a.isdisjoint(b) and a | b == set(range(len(rows)))

    check()


def test_clinvar_merge_is_idempotent(spark):
    stored = spark.createDataFrame([("1", "Benign", "a", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2))], CLINVAR)
    batch = spark.createDataFrame([("1", "Pathogenic", "a", dt.date(2024, 4, 4), None),
                                   ("2", "Benign", "b", dt.date(2024, 4, 4), None)], CLINVAR)
    order = [F.col("CLNSIG").asc_nulls_first(), F.col("CLNHGVS").asc_nulls_first()]
    once = upkeep.upsert_newer(stored, batch, "id_clinvar", "clinvar_date", LOAD, order)
    twice = upkeep.upsert_newer(once, batch, "id_clinvar", "clinvar_date", LOAD, order)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
