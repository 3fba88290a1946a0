"""Loading whole folders of call files and design manifests, on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from cohortlens.plans.panels import load_design_manifests
from cohortlens.schemas import CALL_FILE_COLUMNS, struct

NAMES = "\t".join(CALL_FILE_COLUMNS)


def write(path: str, *lines: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))


def call(pos: int, gene: str, alt: str = "G") -> str:
    given = {"CHROM": "chr1", "POS": str(pos), "REF": "A", "ALT": alt, "SNPEFF_GENE_ID": gene, "AD": "30,40", "DP": "70", "GT": "A/G", "FILTER": "PASS"}
    return "\t".join(given.get(name, "NA") for name in CALL_FILE_COLUMNS)


def test_new_designs_continue_the_stored_ids(spark, scratch):
    names, table = "path\tlaboratorio\tempresa\taño\ttecnologia\ttipo", f"{scratch}/diseno"
    write(f"{scratch}/2023.tsv", names, "beds/a.bed\tTodos\tV\t2023\tcaptura\texoma", "beds/none.bed\t\tV\t2023\tcaptura\tpanel\r")
    write(f"{scratch}/2024.tsv", names, "beds/a.bed\tOtro \tV\t2024\tcaptura\tpanel")
    write(f"{scratch}/2025.tsv", names, "beds/a.bed\tTodos\tV\t2025\tcaptura\tpanel", "beds/missing.bed\tTodos\tV\t2025\tcaptura\tpanel")
    write(f"{scratch}/beds/a.bed", "chr1\t1\t2\tB", "chr1\t3\t4\tENSG1")
    write(f"{scratch}/beds/none.bed")
    genes = spark.createDataFrame([("ENSG1", "A")], "gene_id string, symbol string")
    stored = [(4, "Todos", "V", 2020, "captura", "panel", "X", None)]
    spark.createDataFrame(stored, struct("diseno")).write.parquet(table)
    expected = [*stored, (5, "Todos", "V", 2023, "captura", "exoma", "A-B", None), (6, None, "V", 2023, "captura", "panel", "", None),
                (7, "Otro ", "V", 2024, "captura", "panel", "A-B", None)]
    loaded = load_design_manifests(spark, [f"{scratch}/2023.tsv", f"{scratch}/2024.tsv"], scratch, genes, table)
    assert [tuple(row) for row in loaded.orderBy("id_diseno").collect()] == expected
    with pytest.raises(AnalysisException):
        load_design_manifests(spark, [f"{scratch}/2025.tsv"], scratch, genes, table)
    assert spark.read.parquet(table).count() == len(expected)
