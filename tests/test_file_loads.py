"""Loading VCF lists, report folders and import files, on small files made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cohortlens.plans import table_load
from cohortlens.plans.new_patients import virtual_panel_calls
from cohortlens.plans.report_load import StoredTables, load_reports
from cohortlens.schemas import VK, WAREHOUSE, struct

NOW = "2024-05-01 00:00:00"


def write(path: str, *lines: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))
    return path


def test_import_files_load_once(spark, scratch):
    def table(name, *rows):
        return spark.createDataFrame([(*row, None) for row in rows], struct(name))
    key = ("hg38", "1", 10, "A", "C")
    call = lambda patient, gt: (patient, "r1", 1, *key, gt, 30, 30, 60, "PASS", 1, 0, 0, 0, 0)
    tables = {name: table(name) for name in WAREHOUSE} | {
        "diseno": table("diseno", (1, ' a "quoted", \r\n name ', "e", 2023, "t", "p", "")),
        "paciente": table("paciente", ("P1", "F", None, ""), ("P1", "M", None, ""), ("P2", "FF", None, "")),
        "clinvar": table("clinvar", ("0", "Dummy", "Dummy", None)),
        "corrida": table("corrida", ("r1", 1, dt.date(2023, 1, 1)), ("r1", 2, None)),
        "variantes": table("variantes", (*key, None, None, "0"), ("hg38", "1", 11, "A", "C", None, None, "9")),
        "calidades": table("calidades", call("P1", "0/1"), call("P1", "1/1"), call("P2", "0/1")),
    }
    table_load.write_import_files(tables, f"{scratch}/import")
    first = {r.table_name: tuple(r)[1:] for r in table_load.load_tables(spark, f"{scratch}/import", NOW, f"{scratch}/one").collect()}
    assert first == {"diseno": (1, 0, 0, 0, 1), "paciente": (3, 1, 0, 1, 1), "clinvar": (1, 0, 0, 0, 1), "corrida": (2, 0, 1, 0, 1),
                     "variantes": (2, 0, 1, 0, 1), "reporte_clinvar": (0, 0, 0, 0, 0), "calidades": (3, 0, 1, 1, 1)}
    design, patient = (spark.read.parquet(f"{scratch}/one/{name}").first() for name in ("diseno", "paciente"))
    assert (design.laboratorio, design.genes, design.created_at.year) == (' a "quoted", \r\n name ', "", 2024)
    assert (patient.dx_presuntivo, patient.historia_clinica) == (None, "")
    again = table_load.load_tables(spark, f"{scratch}/import", NOW, f"{scratch}/two", stored=f"{scratch}/one").collect()
    assert sum(r.loaded for r in again) == 0
    for name in WAREHOUSE:
        assert spark.read.parquet(f"{scratch}/two/{name}").collect() == spark.read.parquet(f"{scratch}/one/{name}").collect()


def test_import_files_are_short(spark, scratch, monkeypatch):
    monkeypatch.setattr(table_load, "ROWS_PER_FILE", 2)
    rows = [(f"R{i}", 1, None, None) for i in range(5)]
    table_load.write_import_files({"corrida": spark.createDataFrame(rows, struct("corrida")).coalesce(1)}, scratch)
    assert len([name for name in os.listdir(f"{scratch}/corrida") if name.endswith(".csv")]) == 3
    back = table_load.read_import_file(spark, f"{scratch}/corrida", "corrida", NOW)
    assert sorted(r.id_corrida for r in back.collect()) == [row[0] for row in rows]


def test_report_folder(spark, scratch):
    header = "#VariationID\tSCV\tYour_variant_description_HGVS\tGermline_classification"
    write(f"{scratch}/in/SUB1_report.txt", "##Date: 2024-03-01", header, "77\tSCV1\tNC_1:g.10A>C\tBenign", "78\tSCV2\t\tBenign")
    write(f"{scratch}/in/SUB2_report.txt", "##no day", header)
    names = spark.createDataFrame([("hg38", "1", 10, "A", "C", "Benign", "x", "NC_1:g.10A>C")],
                                  "ref_build string, cromosoma string, posicion int, referencia string, alternativo string, CLNSIG string, CLNHGVS string, HGVS string")
    variants = spark.createDataFrame([("hg38", "1", 10, "A", "C", None, None, "0", None)], struct("variantes"))
    stored = StoredTables(spark.createDataFrame([], struct("clinvar")), variants, spark.createDataFrame([], struct("reporte_clinvar")))
    rows = load_reports(spark, f"{scratch}/in", names, stored, NOW, "20240501_0000", f"{scratch}/one").collect()
    assert {tuple(r)[1:] for r in rows} == {("SUB1", dt.date(2024, 3, 1), 2, 1, 1), ("SUB2", None, 0, 0, 0)}
    with open(f"{scratch}/one/submissions/tabla_variantes2-SUB1-20240501_0000.csv") as file:
        assert file.read().splitlines() == [",".join([*VK, "id_clinvar"]), "hg38,1,10,A,C,77"]
    names_of = ("clinvar", "variantes", "reporte_clinvar")
    now = StoredTables(*[spark.read.parquet(f"{scratch}/one/{name}") for name in names_of])
    assert now.variantes.first().id_clinvar == "77" and now.clinvar.count() == 1 and now.reporte_clinvar.count() == 2
    load_reports(spark, f"{scratch}/in", names, now, NOW, "20240502_0000", f"{scratch}/two")
    for name in names_of:
        assert sorted(spark.read.parquet(f"{scratch}/two/{name}").collect(), key=str) == sorted(getattr(now, name).collect(), key=str)


def test_virtual_panel_edges(spark):
    """A region covers start + 1 to end; a deletion counts with all bases of its REF."""
    manifest = spark.createDataFrame([(2, "a.bed"), (3, "a.bed"), (4, "none.bed")], "line_no long, path string")
    regions = spark.createDataFrame([("a.bed", "chr1", 99, 200), ("a.bed", "1", 150, 16_500)], "path string, chrom string, start long, end long")
    flat = spark.createDataFrame([("v", i, "chr1", pos, ref) for i, (pos, ref) in enumerate(
        [(99, "A"), (98, "ACG"), (100, "A"), (160, "A"), (16_500, "A"), (16_501, "A"), (None, "A")])], "path string, line_no long, CHROM string, POS int, REF string")
    found = virtual_panel_calls(flat, manifest, regions).collect()
    assert sorted((r.id_diseno, r.line_no) for r in found) == [(d, i) for d in (1, 2) for i in (1, 2, 3, 4)]
