"""The seven warehouse tables built from the raw inputs of one folder.

``build_warehouse`` assembles them lazily: ``calidades``, ``variantes`` and
``clinvar`` from the call rows, ``diseno`` from the panel manifest and BEDs,
``paciente`` and ``corrida`` as supplied, ``reporte_clinvar`` from returned
submitter reports.  Each table is a plan, computed only when used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import ingest, panels
from cohortlens.schemas import columns
from cohortlens.sources.tables import Inputs

# Release date of the ClinVar annotation the call files carry.
DEFAULT_RELEASE_DATE = "2024-04-04"


@dataclass
class Warehouse:
    calidades: DataFrame
    variantes: DataFrame
    clinvar: DataFrame
    diseno: DataFrame
    paciente: DataFrame
    corrida: DataFrame
    reporte_clinvar: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {
            "calidades": self.calidades, "variantes": self.variantes, "clinvar": self.clinvar,
            "diseno": self.diseno, "paciente": self.paciente, "corrida": self.corrida,
        }
        if self.reporte_clinvar is not None:
            out["reporte_clinvar"] = self.reporte_clinvar
        return out


def supplied_patients(patients: DataFrame) -> DataFrame:
    """The patient register as supplied, in ``paciente`` layout (no load time yet)."""
    return patients.select("id_genomica", "sexo", "dx_presuntivo", "historia_clinica",
                           F.lit(None).cast("timestamp").alias("created_at"))


def supplied_runs(runs: DataFrame) -> DataFrame:
    """The run register as supplied, in ``corrida`` layout (no load time yet)."""
    return runs.select("id_corrida", F.col("id_diseno").cast("int").alias("id_diseno"), "fecha",
                       F.lit(None).cast("timestamp").alias("created_at"))


def build_warehouse(inputs: Inputs, release_date=DEFAULT_RELEASE_DATE, with_reports: bool = False,
                    ingested: ingest.IngestResult | None = None) -> Warehouse:
    if ingested is None:
        ingested = ingest.ingest_calls(inputs.call_rows, release_date)
    diseno = panels.build_designs(inputs.panel_manifest, inputs.panel_regions, inputs.gene_ids)
    reporte = None
    if with_reports:
        from cohortlens.plans import reconcile
        reporte = reconcile.report_accessions(reconcile.parse_reports(inputs.report_lines))
    return Warehouse(
        calidades=ingested.calidades,
        variantes=ingested.variantes,
        clinvar=ingested.clinvar,
        diseno=diseno,
        paciente=supplied_patients(inputs.patients).select(*columns("paciente")),
        corrida=supplied_runs(inputs.runs).select(*columns("corrida")),
        reporte_clinvar=reporte,
    )
