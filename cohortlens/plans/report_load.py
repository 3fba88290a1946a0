"""Loading a folder of returned ClinVar reports into the warehouse.

All reports are read in one scan.  Each submission gets its own three tables
as files for people to look at; the stored tables then take up the reported
accessions, classifications and ids together, in whatever order the reports
are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.paths import file_name
from cohortlens.operators import upkeep
from cohortlens.operators.dedup import keep_first
from cohortlens.plans import reconcile
from cohortlens.plans.ingest import save_stage
from cohortlens.schemas import VK
from cohortlens.sources.files import read_reports
from cohortlens.sources.named_files import write_named_files
from cohortlens.sources.reports import report_headers


@dataclass
class StoredTables:
    """The tables that reports change."""

    clinvar: DataFrame
    variantes: DataFrame
    reporte_clinvar: DataFrame


def complete_records() -> Column:
    """A record says what a variant is: it has an id, a classification and a name."""
    return F.col("VariationID").isNotNull() & F.col("classification").isNotNull() & F.col("Your_variant_description_HGVS").isNotNull()


def one_name_per_variant(candidates: DataFrame) -> DataFrame:
    """One named candidate for each variant key: the first by its ClinVar annotation."""
    return keep_first(candidates, VK, [F.col(c).asc_nulls_first() for c in ("CLNSIG", "CLNHGVS", "HGVS")])


def write_submission_tables(tables: dict[str, DataFrame], folder: str, run_stamp: str) -> int:
    """Writes ``<table>-<submission id>-<run stamp>.csv`` for each table and submission; returns how many files.

    Every table has ``submission_id`` and ``place`` (the order of its rows) besides its own columns.
    """
    lines = None
    for name, table in tables.items():
        own = [c for c in table.columns if c not in ("submission_id", "place")]
        file = F.concat(F.lit(f"{folder}/{name}-"), "submission_id", F.lit(f"-{run_stamp}.csv")).alias("file")
        options = {"escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        rows = table.select(file, "place", F.to_csv(F.struct(*own), options).alias("line"))
        header = table.select(file, F.lit("").alias("place"), F.lit(",".join(own)).alias("line")).distinct()
        lines = rows.union(header) if lines is None else lines.union(rows).union(header)
    return write_named_files(lines, ["place", "line"])


def load_reports(spark: SparkSession, folder: str, candidates: DataFrame, stored: StoredTables, loaded_at, run_stamp: str, out: str) -> DataFrame:
    """Loads all reports in ``folder``; returns one row per report, also for one without records.

    ``candidates`` are the submitted variants with their standard names.
    Writes below ``out`` the tables of each submission and the updated
    ``clinvar``, ``variantes`` and ``reporte_clinvar``.  Records that lack an
    id, a classification or a name are counted and left out of ``clinvar``.
    Loading the same reports again at the same time changes nothing.
    """
    c = F.col
    lines = save_stage(read_reports(spark, folder), f"{out}/lines")
    records = save_stage(reconcile.parse_reports(lines), f"{out}/records")
    named = one_name_per_variant(candidates)
    reported = records.select("path", "submission_id", c("VariationID").alias("id_clinvar"), c("Your_variant_description_HGVS").alias("HGVS"))
    matched = save_stage(reported.filter(c("HGVS") != "").join(named.select(*VK, "HGVS"), "HGVS"), f"{out}/matched")

    in_order = F.concat_ws("/", "path", F.lpad(c("line_no").cast("string"), 12, "0")).alias("place")
    write_submission_tables({
        "tabla_reporte_clinvar": records.select("submission_id", in_order, c("SCV").alias("id_submission"), c("VariationID").alias("id_clinvar")),
        "tabla_clinvar": records.filter(complete_records()).select(
            "submission_id", in_order, c("VariationID").alias("id_clinvar"), c("classification").alias("CLNSIG"),
            c("Your_variant_description_HGVS").alias("CLNHGVS"), c("report_date").alias("clinvar_date")),
        "tabla_variantes2": matched.select("submission_id", F.lit("1").alias("place"), *VK, "id_clinvar"),
    }, f"{out}/submissions", run_stamp)

    batch = reconcile.report_clinvar_rows(records.filter(complete_records()))
    order = [c("clinvar_date").desc_nulls_last(), c("CLNSIG"), c("CLNHGVS")]
    upkeep.upsert_newer(stored.clinvar, batch, "id_clinvar", "clinvar_date", loaded_at, order).write.parquet(f"{out}/clinvar")
    upkeep.apply_clinvar_ids(stored.variantes, matched.select(*VK, "id_clinvar")).write.parquet(f"{out}/variantes")
    accessions = reconcile.report_accessions(records).filter("id_submission IS NOT NULL AND id_clinvar IS NOT NULL")
    upkeep.upsert_keep_stored(stored.reporte_clinvar, accessions, ["id_submission"], loaded_at).write.parquet(f"{out}/reporte_clinvar")

    counted = records.groupBy("path").agg(F.count("*").alias("records"), F.count_if(~complete_records()).alias("incomplete"))
    variants = matched.select("path", *VK).distinct().groupBy("path").agg(F.count("*").alias("variants"))
    return (lines.select("path").distinct().join(report_headers(lines).select("path", "report_date"), "path", "left")
            .join(counted, "path", "left").join(variants, "path", "left").fillna(0, ["records", "incomplete", "variants"])
            .select("path", F.substring_index(file_name(c("path")), "_", 1).alias("submission_id"), "report_date", "records", "incomplete", "variants"))
