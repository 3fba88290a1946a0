"""The frequency file: order of its records, nulls, header."""

from __future__ import annotations

from cohortlens.plans.frequency_vcf import HEADER, write_frequency_vcf

FREQUENCIES = "cromosoma string, posicion int, referencia string, alternativo string, cantidad_pacientes long, pacientes_cohorte long, frecuencia long"


def test_one_sorted_file(spark, scratch):
    order = [("2", 5, "A", "C"), ("2", 5, "A", "T"), ("2", 5, "G", "A"), ("2", 40, "A", "C"), ("10", 3, "A", "C"), ("X", 1, "A", "C"), ("Y", 1, "A", "C"),
             ("M", 1, "A", "C"), ("GL000", 1, "A", "C"), ("MT", 1, "A", "C"), ("x", 1, "A", "C")]
    rows = [(*key, 3, 0 if key[0] == "x" else 10, None if key[0] == "x" else 30) for key in order]
    records = write_frequency_vcf(spark.createDataFrame(rows[::-1], FREQUENCIES).repartition(5), f"{scratch}/out/all.vcf").orderBy("record_no").collect()
    lines = [f"chr{c}\t{p}\t.\t{r}\t{a}\t.\t.\tPATIENTS=3;TOTAL=" + ("0;PCT=." if c == "x" else "10;PCT=30") for c, p, r, a in order]
    assert [(r.record_no, r.line) for r in records] == list(enumerate(lines, 1))
    with open(f"{scratch}/out/all.vcf") as written:
        assert written.read().splitlines() == HEADER + lines


def test_no_frequencies(spark, scratch):
    assert write_frequency_vcf(spark.createDataFrame([], FREQUENCIES), f"{scratch}/none.vcf").collect() == []
    with open(f"{scratch}/none.vcf") as written:
        assert written.read().splitlines() == HEADER
