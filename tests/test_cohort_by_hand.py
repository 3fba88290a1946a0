"""Cohort results over a small warehouse whose expected rows are written out by hand."""

from __future__ import annotations

import pytest

from cohortlens.plans import cohort
from cohortlens.schemas import CALLERS

KEY = {"V1": ("b", "1", 10, "A", "G"), "V2": ("b", "1", 20, "C", "T"), "V3": ("b", "2", 30, "G", "A"), "V4": ("b", "2", 40, "T", "C")}
VARIANT = "ref_build string, cromosoma string, posicion int, referencia string, alternativo string"


@pytest.fixture(scope="module")
def warehouse(spark):
    """Design 1 is the cohort's; run R1 also carries design 2, and P0 is not in the patient register."""
    calls = []

    def call(patient, run, design, variant, dp=60, alt=30, passed="PASS"):
        calls.append((patient, run, design, *KEY[variant], alt, dp, passed, *[1] * len(CALLERS)))
    for patient in ("P1", "P2", "P3", "P4", "P5"):
        call(patient, "R1", 1, "V3", dp=49)  # too shallow: counts for the cohort's size only
    call("P1", "R1", 1, "V1")
    call("P1", "R2", 1, "V1")  # the same patient in a second run counts once
    call("P0", "R1", 1, "V1")  # carries the variant, but isn't part of the size
    call("P2", "R1", 1, "V2")  # exactly one in five
    call("P3", "R1", 1, "V4")  # common enough, but has no ClinVar record
    call("P9", "R1", 2, "V2")  # the run's other design
    types = f"id_genomica string, id_corrida string, id_diseno int, {VARIANT}, reads_alt int, DP int, filter string, "
    return {
        "calidades": spark.createDataFrame(calls, types + ", ".join(f"{c} int" for c in CALLERS)),
        "corrida": spark.createDataFrame([("R1", 1), ("R1", 1), ("R2", 1), ("R1", 2)], "id_corrida string, id_diseno int"),
        "diseno": spark.createDataFrame([(1, "Helicap", 2023, "Todos"), (2, "Helicap", 2024, "Todos"), (3, "Helicap", 2023, None)],
                                        "id_diseno int, empresa string, anio int, laboratorio string"),
        "paciente": spark.createDataFrame([(f"P{i}",) for i in (1, 2, 3, 4, 5, 5, 9)], "id_genomica string"),
        "variantes": spark.createDataFrame([(*KEY["V1"], "SNP", "G1", "7"), (*KEY["V2"], "SNP", "G2", "0"), (*KEY["V3"], "SNP", "G3", "0"),
                                            (*KEY["V4"], "SNP", "G4", "99")], f"{VARIANT}, tipo string, gen string, id_clinvar string"),
        "clinvar": spark.createDataFrame([("7", "Benign", "n1"), ("7", "Pathogenic", "n2"), ("0", "Dummy", "Dummy")],
                                         "id_clinvar string, CLNSIG string, CLNHGVS string"),
    }


def test_population_frequency(warehouse):
    rows = cohort.population_frequency(**warehouse, empresa="HELICAP", anio=2023, laboratorio="todos").collect()
    assert sorted((r.posicion, r.gen, r.CLNSIG, r.cantidad_pacientes, r.frecuencia) for r in rows) == [
        (10, "G1", "Benign", 2, 40), (10, "G1", "Pathogenic", 2, 40), (20, "G2", "Dummy", 1, 20)]


def test_all_cohorts(warehouse):
    rows = cohort.cohort_frequency_all(**warehouse).collect()
    assert sorted((r.anio, r.posicion, r.frecuencia) for r in rows) == [(2023, 10, 40), (2023, 10, 40), (2023, 20, 20), (2024, 20, 100)]


def test_cohort_sizes(warehouse):
    tables = {k: warehouse[k] for k in ("calidades", "corrida", "diseno", "paciente")}
    rows = cohort.cohort_summary(**tables).collect()
    assert sorted((r.anio, r.designs, r.patients, r.calls) for r in rows) == [(2023, 1, 5, 10), (2024, 1, 1, 1)]


def test_annotated_carriers(warehouse):
    rows = cohort.annotated_carriers(warehouse["calidades"], warehouse["variantes"], warehouse["clinvar"]).collect()
    assert sorted((r.id_diseno, r.posicion, r.CLNSIG, r.cantidad_pacientes) for r in rows) == [
        (1, 10, "Benign", 2), (1, 10, "Pathogenic", 2), (1, 20, "Dummy", 1), (2, 20, "Dummy", 1)]


def test_approximate_counts_of_several_hundred_patients(spark):
    sizes = {n: ("b", "1", n, "A", "G") for n in (1, 2, 11, 12, 150, 400, 700)}
    calls = [(f"P{n}-{i}", 1, *key, 30, 60, "PASS") for n, key in sizes.items() for i in range(n)]
    table = spark.createDataFrame(calls, f"id_genomica string, id_diseno int, {VARIANT}, reads_alt int, DP int, filter string")
    for row in cohort.approx_carrier_counts(table).collect():
        assert abs(row.carriers - row.posicion) <= 0.05 * row.posicion
