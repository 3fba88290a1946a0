"""Reconciling ClinVar's answer: returned reports to warehouse updates.

From the parsed submitter reports:

* ``report_accessions`` - ``reporte_clinvar`` rows: each record's SCV
  accession with its ClinVar variation id;
* ``report_clinvar_rows`` - new ``clinvar`` rows: variation id,
  classification, submitted name, report date;
* ``match_reported_variants`` - submitted candidates matched back by their
  standard name, giving each variant key its new ClinVar id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.dedup import keep_first
from cohortlens.schemas import VK
from cohortlens.sources.reports import parse_submitter_reports


def parse_reports(report_lines: DataFrame) -> DataFrame:
    return parse_submitter_reports(report_lines)


def report_accessions(records: DataFrame) -> DataFrame:
    """``reporte_clinvar`` rows: one per record, the record's SCV (not the report's id)."""
    return records.select(
        F.col("SCV").alias("id_submission"), F.col("VariationID").alias("id_clinvar"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )


def report_clinvar_rows(records: DataFrame) -> DataFrame:
    """New ``clinvar`` rows from the reports, dated by each report's date line."""
    return records.select(
        F.col("VariationID").alias("id_clinvar"), F.col("classification").alias("CLNSIG"),
        F.col("Your_variant_description_HGVS").alias("CLNHGVS"), F.col("report_date").alias("clinvar_date"),
        F.lit(None).cast("timestamp").alias("last_update"),
    )


def match_reported_variants(candidates: DataFrame, clinvar_rows: DataFrame) -> DataFrame:
    """(variant key, new id_clinvar) for candidates whose standard name was reported.

    One candidate per variant key; exact text match of its ``HGVS`` with the
    reported name; null or empty names never match.  A name reported twice
    gives two rows.
    """
    one_per_key = keep_first(candidates.filter(F.col("HGVS") != ""), VK, [F.col("HGVS")])
    reported = clinvar_rows.filter(F.col("CLNHGVS") != "").select(
        F.col("CLNHGVS").alias("HGVS"), F.col("id_clinvar").alias("_new_id")
    )
    matched = one_per_key.select(*VK, "HGVS").join(reported, "HGVS")
    return matched.select(*VK, F.col("_new_id").alias("id_clinvar"), F.lit(None).cast("timestamp").alias("created_at"))
