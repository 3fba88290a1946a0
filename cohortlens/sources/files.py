"""Reading the warehouse's raw inputs straight from files.

Each reader turns files into the same DataFrame shape the jobs take from
tables, so a folder of real files and a folder of Parquet inputs go through
the same plans:

* ``read_vcf``            VCF files (or a list file naming them) -> VCF lines
* ``read_design_manifest`` tab-separated manifest -> ``panel_manifest``
* ``read_bed``            BED files -> ``panel_regions``
* ``read_reports``        submitter report files -> report lines

All of them go through ``read_text_lines``: one parallel scan, lines numbered
per file without a single-task pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.text_lines import read_text_lines
from cohortlens.sources.vcf import multi_sample_files

# Manifest columns and the header spellings each may have.
MANIFEST_COLUMNS = {
    "path": ["path"], "laboratorio": ["laboratorio"], "empresa": ["empresa"], "anio": ["año", "anio"],
    "tecnologia": ["tecnologia"], "tipo": ["tipo"],
}

# What a scan puts in front of a path that was given without it: scheme and host.
LOCATION = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_vcf(spark: SparkSession, paths: str | Sequence[str] | None = None, list_file: str | None = None,
             check_single_sample: bool = True) -> DataFrame:
    """VCF files as (path, line_no, line); ``list_file`` names one VCF path per line.

    A file describing more than one sample is refused: the flat call table
    is per sample.
    """
    if list_file is not None:
        listed = spark.read.text(list_file).filter(F.trim("value") != "")
        paths = [r.value.strip() for r in listed.collect()]
    if not paths:
        raise ValueError("no VCF paths given")
    lines = read_text_lines(spark, paths)
    if check_single_sample and multi_sample_files(lines).limit(1).count() > 0:
        raise ValueError("a VCF file names more than one sample; split it per sample first")
    return lines


def read_design_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The panel manifest (tab-separated, header line) as ``panel_manifest`` rows, in file order.

    Columns are found by header name (``año`` or ``anio`` for the year).
    A blank ``laboratorio`` is null: such a design belongs to no cohort.
    Lines may end in LF or CRLF; the line end is not part of the last field.
    """
    lines = read_text_lines(spark, path)
    header = lines.filter(F.col("line_no") == 1).select("path", F.split("line", "\t", -1).alias("names"))
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(header, "path")
    fields = F.split(F.col("line"), "\t", -1)

    def column(spellings):
        found = [F.array_position(F.col("names"), s) for s in spellings]
        idx = F.greatest(*found) if len(found) > 1 else found[0]
        return F.when(idx > 0, F.get(fields, (idx - 1).cast("int")))

    cols = {name: column(spellings) for name, spellings in MANIFEST_COLUMNS.items()}
    cols["anio"] = cols["anio"].try_cast("int")
    cols["laboratorio"] = F.when(cols["laboratorio"] != "", cols["laboratorio"])
    return body.select((F.col("line_no") - 1).alias("line_no"), *[v.alias(k) for k, v in cols.items()])


def read_manifest_beds(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """The regions of all BED files a manifest names, each under the path the manifest has for it.

    Relative paths start at ``folder``.  A file that doesn't exist is an error.
    """
    named = [row["path"] for row in manifest.select("path").distinct().collect()]  # one per panel
    full = {name: name if "://" in name or name.startswith("/") else f"{folder.rstrip('/')}/{name}" for name in named}
    regions = read_bed(spark, sorted(set(full.values())))
    owners = spark.createDataFrame([(re.sub(LOCATION, "", at), name) for name, at in full.items()], "_at string, _name string")
    return (regions.join(F.broadcast(owners), F.regexp_replace("path", LOCATION, "") == F.col("_at")).withColumn("path", F.col("_name")).drop("_at", "_name"))


def read_bed(spark: SparkSession, paths: str | Sequence[str], path_as: dict[str, str] | None = None) -> DataFrame:
    """BED files as ``panel_regions`` rows (path, chrom, start, end, name).

    ``path_as`` maps a file's full path to another name for it;
    ``read_manifest_beds`` does so for all files of a manifest.
    """
    lines = read_text_lines(spark, paths).filter(~F.col("line").startswith("#") & (F.col("line") != ""))
    f = F.split(F.col("line"), "\t", -1)
    out = lines.select(
        F.col("path"), F.get(f, 0).alias("chrom"), F.get(f, 1).try_cast("long").alias("start"),
        F.get(f, 2).try_cast("long").alias("end"), F.nullif(F.get(f, 3), F.lit("")).alias("name"),
    )
    if path_as:
        mapping = F.create_map(*[F.lit(x) for kv in path_as.items() for x in kv])
        out = out.withColumn("path", F.coalesce(mapping[F.col("path")], F.col("path")))
    return out


def read_reports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Submitter report files as (path, line_no, line), for ``parse_submitter_reports``."""
    return read_text_lines(spark, paths)
