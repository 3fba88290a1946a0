"""Reading raw input files: manifest, BED, VCF list, reports, and a designs job over them."""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import panels
from cohortlens.sources.files import read_design_manifest, read_manifest_beds, read_reports
from cohortlens.sources.reports import parse_submitter_reports


def _write(path, lines, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(end.join(lines))


def test_designs_from_files(spark, scratch):
    # Made-up manifest and BED files for the test; CRLF line ends and no final newline, as such files come.
    _write(f"{scratch}/listado.tsv", ["path\tlaboratorio\tempresa\taño\ttecnologia\ttipo",
                                      "beds/a.bed\tTodos\tHelicap\t2023\tcaptura\texoma",
                                      "beds/a.bed\tOtro \tHelicap\t2023\tcaptura\tpanel",
                                      "beds/empty.bed\t\tSeqorra\t2024\tamplicones\tpanel"], end="\r\n")
    _write(f"{scratch}/beds/a.bed", ["chr1\t1\t2\tB-AS1", "chr1\t3\t4\tA", "chr1\t5\t6\tENSG1", "chr1\t7\t8\tENSG9",
                                    "chr1\t9\t10\tchr1,A", "chr1\t11\t12\t123", "chr1\t13\t14"])
    _write(f"{scratch}/beds/empty.bed", [])
    manifest = read_design_manifest(spark, f"{scratch}/listado.tsv")
    rows = manifest.orderBy("line_no").collect()
    assert [(r.line_no, r.anio, r.laboratorio) for r in rows] == [(1, 2023, "Todos"), (2, 2023, "Otro "), (3, 2024, None)]
    assert rows[0].tipo == "exoma"
    beds = read_manifest_beds(spark, manifest, scratch)
    genes = spark.createDataFrame([("ENSG1", "A"), ("ENSG9", None)], "gene_id string, symbol string")
    designs = panels.build_designs(manifest.withColumn("tipo", manifest.tipo), beds, genes).orderBy("id_diseno").collect()
    assert [d.genes for d in designs] == ["A-B_AS1", "A-B_AS1", ""]


def test_report_files(spark, scratch):
    # A made-up returned report for the test.
    _write(f"{scratch}/SUB5_submitter_report.txt", ["##Date: 2024-01-02", "#VariationID\tSCV\tGermline_classification",
                                                    "5\tSCV5\tBenign", ""])
    rows = parse_submitter_reports(read_reports(spark, f"{scratch}/SUB5_submitter_report.txt")).collect()
    assert [(r.submission_id, str(r.report_date), r.VariationID, r.classification) for r in rows] == [
        ("SUB5", "2024-01-02", "5", "Benign")]
