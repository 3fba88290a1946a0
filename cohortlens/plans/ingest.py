"""Call ingestion: flat call rows to the clinvar, variantes and calidades tables.

Three stages, each a lazy plan:

1. ``concatenated_calls`` - every call file row tagged with patient, run and
   design (from its path); a record repeated inside one file is kept once,
   at its first line, so its first gene annotation wins.
2. ``clean_calls`` - depths reconciled across callers, unusable calls
   dropped, caller flags and ClinVar ids derived.
3. ``quality_table``, ``variant_table`` and ``clinvar_table`` - the three
   warehouse tables, all from the same cleaned calls.

``ingest_calls`` runs all three and can save either stage as a checkpoint
and resume from it: the saved Parquet holds everything the later stages
read, so a resumed run gives the same tables as an uninterrupted one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import callers, depths, genotype, ids, paths
from cohortlens.functions.text import date_lit
from cohortlens.operators import filters
from cohortlens.operators.broadcast import fills_cluster, spread
from cohortlens.operators.dedup import keep_first, keep_first_of_few
from cohortlens.schemas import CALL_FILE_COLUMNS, CALL_RECORD_KEY, VK, columns
from cohortlens.session import compiled_methods, even_scans, small_scans, unsorted_folders

MISSING_TEXT = "NA"
DEFAULT_REF_BUILD = "hg38"
# Placeholder ClinVar record for variants without an id, and the other placeholder id.
NO_CLINVAR_ID = "0"
DASH_CLINVAR_ID = "-"
PLACEHOLDER_TEXT = "Dummy"

TAG_COLUMNS = ["path", "line_no", "id_genomica", "id_corrida", "id_diseno"]
STAGE_ONE_COLUMNS = TAG_COLUMNS + CALL_FILE_COLUMNS
STAGE_TWO_COLUMNS = TAG_COLUMNS + [
    "cromosoma", "POS", "ID", "REF", "ALT", "FILTER", "SNPEFF_GENE_ID", "VARTYPE", "CLNSIG",
    "CLNHGVS", "GT", "Ref_depth", "Alt_depth", "DP",
    "deepvariant", "freebayes", "haplotypecaller", "platypus", "samtools", "cantidad", "id_clinvar",
]


def null_missing_text(call_rows: DataFrame) -> DataFrame:
    """Text ``NA`` in any text field of a call file is a missing value."""
    out = []
    for name, dtype in call_rows.dtypes:
        if name in CALL_FILE_COLUMNS and dtype == "string":
            out.append(F.nullif(F.col(name), F.lit(MISSING_TEXT)).alias(name))
        else:
            out.append(F.col(name))
    return call_rows.select(*out)


def tag_with_sample(calls: DataFrame) -> DataFrame:
    """Adds patient, run and design, all read from the call file's path; a design the rows bring along stays."""
    p = F.col("path")
    design = paths.call_file_design(p)
    if "id_diseno" in calls.columns:
        design = F.coalesce("id_diseno", design)
    return calls.withColumns({"id_genomica": paths.call_file_patient(p), "id_corrida": paths.call_file_run(p), "id_diseno": design})


def dedup_calls(calls: DataFrame, file_column: str = "path", large: bool = False) -> DataFrame:
    """Within one file, the first line of each record (site and FORMAT fields, nulls equal).

    Numbers lead the order of the sort: they settle most comparisons without the texts.
    Few records are repeated, so of a ``large`` table only the rows of those are moved.
    """
    keys = ["_file", "POS", file_column] + [name for name in CALL_RECORD_KEY if name != "POS"]
    first = keep_first_of_few if large else keep_first
    return first(calls.withColumn("_file", F.xxhash64(file_column)), keys, [F.col("line_no")]).drop("_file")


def concatenated_calls(call_rows: DataFrame) -> DataFrame:
    """Stage one: tagged call rows, one per record and file.

    Tags depend on the path alone, so only the rows that deduplication keeps get them.
    """
    if fills_cluster(call_rows):
        single = dedup_calls(null_missing_text(call_rows), large=True)
    else:
        single = dedup_calls(null_missing_text(spread(call_rows)))
    return tag_with_sample(single).select(*STAGE_ONE_COLUMNS)


def concatenated_from_tagged(tagged: DataFrame) -> DataFrame:
    """Stage one of rows already tagged with patient, run and design (``NA`` still text)."""
    return dedup_calls(null_missing_text(tagged), large=fills_cluster(tagged)).select(*STAGE_ONE_COLUMNS)


def clean_calls(stage_one: DataFrame) -> DataFrame:
    """Stage two: reconciled depths, usable calls only, caller flags and ClinVar ids."""
    c = F.col
    ref_depth = depths.reference_depth(c("NR"), c("RO"), c("AD"))
    alt_depth = depths.alternate_depth(c("NV"), c("AO"), c("AD"))
    with_depths = stage_one.withColumns({"Ref_depth": ref_depth, "Alt_depth": alt_depth}).withColumn(
        "DP_total", depths.total_depth(c("DP"), c("Ref_depth"), c("Alt_depth"))
    )
    # The filters run on the text fields of every row, so they read each depth as seldom as they can:
    # with both depths there, the total is missing only if the reported one is no number or their sum is none.
    known_total = F.when(c("DP").isNotNull(), depths.whole_number(c("DP"))).otherwise(F.try_add(c("Ref_depth"), c("Alt_depth")))
    kept = (
        with_depths.filter(~filters.zero_depth(c("Ref_depth"), c("Alt_depth")))
        .filter(~filters.has_comma(c("ALT")) & ~filters.has_comma(c("NR")) & ~filters.has_comma(c("NV")))
        .filter(c("Ref_depth").bitwiseOR(c("Alt_depth")).isNotNull() & known_total.isNotNull())
        .filter(filters.allele_length_ok(c("REF"), c("ALT")))
    )
    flags = callers.caller_flags(c("set"))
    return kept.select(
        *TAG_COLUMNS,
        F.replace(c("CHROM"), F.lit("chr"), F.lit("")).alias("cromosoma"),
        "POS", "ID", "REF", "ALT", "FILTER", "SNPEFF_GENE_ID", "VARTYPE", "CLNSIG", "CLNHGVS", "GT",
        "Ref_depth", "Alt_depth", c("DP_total").alias("DP"),
        *[flags[name].alias(name) for name in ["deepvariant", "freebayes", "haplotypecaller", "platypus", "samtools"]],
        callers.caller_count(flags).alias("cantidad"),
        ids.clinvar_id(c("ID")).alias("id_clinvar"),
    )


def usable_for_tables(stage_two: DataFrame) -> DataFrame:
    """The allele limit applies again to a resumed stage two."""
    return stage_two.filter(filters.allele_length_ok(F.col("REF"), F.col("ALT")))


def quality_table(stage_two: DataFrame, ref_build: str = DEFAULT_REF_BUILD, keep_origin: bool = False,
                  also: Sequence[str] = ()) -> DataFrame:
    """``calidades``: one row per cleaned call, with no further deduplication.

    ``keep_origin`` appends the call's ``path`` and ``line_no``, ``also`` further
    columns of the cleaned calls.
    """
    c = F.col
    calls = usable_for_tables(stage_two)
    origin = [c("path"), c("line_no")] if keep_origin else []
    return calls.select(
        "id_genomica", "id_corrida", c("id_diseno").cast("int").alias("id_diseno"),
        F.lit(ref_build).alias("ref_build"), "cromosoma",
        c("POS").alias("posicion"), c("REF").alias("referencia"), c("ALT").alias("alternativo"),
        genotype.encode_genotype_filled(c("GT"), c("REF"), c("ALT")).alias("GT"),
        c("Ref_depth").alias("reads_ref"), c("Alt_depth").alias("reads_alt"), "DP",
        F.translate(c("FILTER"), ",", "-").alias("filter"),
        *[c(name) for name in ["haplotypecaller", "freebayes", "samtools", "platypus", "deepvariant"]],
        F.lit(None).cast("timestamp").alias("created_at"),
        *origin, *also,
    )


def variant_table(stage_two: DataFrame, ref_build: str = DEFAULT_REF_BUILD, only: DataFrame | None = None,
                  order: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """``variantes``: one row per variant key (those in ``only``, if given); type, gene and id of its first call.

    ``order`` names the columns that say which call is first.
    """
    c = F.col
    calls = usable_for_tables(stage_two).select(
        F.lit(ref_build).alias("ref_build"), "cromosoma", c("POS").alias("posicion"),
        c("REF").alias("referencia"), c("ALT").alias("alternativo"),
        c("VARTYPE").alias("tipo"), c("SNPEFF_GENE_ID").alias("gen"),
        F.coalesce(c("id_clinvar"), F.lit(NO_CLINVAR_ID)).alias("id_clinvar"),
        *order,
    )
    if only is not None:
        calls = calls.join(only, VK, "left_semi")
    first = keep_first(calls, VK, [c(name) for name in order])
    return first.select(*VK, "tipo", "gen", "id_clinvar", F.lit(None).cast("timestamp").alias("created_at"))


def clinvar_table(stage_two: DataFrame, release_date) -> DataFrame:
    """``clinvar``: records named by the calls, stamped with the release date.

    Significance lists use ``|`` instead of ``,``.  The placeholder id ``-``
    gets ``Dummy`` texts, and the record ``('0', 'Dummy', 'Dummy')`` that
    variants without an id point to is always present.  Identical rows
    appear once; an id annotated differently in two files keeps both.
    """
    c = F.col
    is_dash = c("id_clinvar") == DASH_CLINVAR_ID
    named = usable_for_tables(stage_two).filter(c("id_clinvar").isNotNull()).select(
        "id_clinvar",
        F.when(is_dash, F.lit(PLACEHOLDER_TEXT)).otherwise(F.translate(c("CLNSIG"), ",", "|")).alias("CLNSIG"),
        F.when(is_dash, F.lit(PLACEHOLDER_TEXT)).otherwise(c("CLNHGVS")).alias("CLNHGVS"),
    )
    spark = stage_two.sparkSession
    placeholder = spark.createDataFrame(
        [(NO_CLINVAR_ID, PLACEHOLDER_TEXT, PLACEHOLDER_TEXT)], "id_clinvar string, CLNSIG string, CLNHGVS string"
    )
    rows = named.unionByName(placeholder).distinct()
    return rows.select(
        "id_clinvar", "CLNSIG", "CLNHGVS",
        date_lit(release_date).alias("clinvar_date"),
        F.lit(None).cast("timestamp").alias("last_update"),
    )


@dataclass
class IngestResult:
    calidades: DataFrame
    variantes: DataFrame
    clinvar: DataFrame
    stage_two: DataFrame


STAGE_ONE = "stage_one"
STAGE_TWO = "stage_two"


def save_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a stage to Parquet and returns it read back, which cuts the lineage.

    Its inputs are read in small scans, so no task sorts more rows as they grow.
    ``partition_by`` lays the files out by those columns (``id_diseno`` for
    calls), so a later filter or join on them reads only the matching folders.
    """
    writer = df.write.mode("errorifexists")
    with small_scans(df.sparkSession), even_scans(df.sparkSession), compiled_methods(df.sparkSession):
        if partition_by:
            with unsorted_folders(df.sparkSession):
                writer.partitionBy(*partition_by).parquet(path)
        else:
            writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def tables_from_stage_two(stage_two: DataFrame, release_date, ref_build: str = DEFAULT_REF_BUILD) -> "IngestResult":
    """The three warehouse tables of a (saved) stage two."""
    return IngestResult(
        calidades=quality_table(stage_two, ref_build).select(*columns("calidades")),
        variantes=variant_table(stage_two, ref_build).select(*columns("variantes")),
        clinvar=clinvar_table(stage_two, release_date).select(*columns("clinvar")),
        stage_two=stage_two,
    )


def ingest_calls(call_rows: DataFrame | None, release_date, ref_build: str = DEFAULT_REF_BUILD,
                 save_stage_one: str | None = None, save_stage_two: str | None = None,
                 resume_from: str | None = None, resume_stage: str | None = None) -> IngestResult:
    """Flat call rows to the three warehouse tables.

    ``save_stage_one`` / ``save_stage_two`` name folders to save stage one or
    two in.  ``resume_from`` with ``resume_stage`` (``"stage_one"`` or
    ``"stage_two"``) starts from such a save instead of ``call_rows``.
    Saving stage two also shares the cleaned calls between the three tables.
    """
    if resume_from is not None:
        if resume_stage not in (STAGE_ONE, STAGE_TWO):
            raise ValueError("resume_stage must be 'stage_one' or 'stage_two'")
        spark = call_rows.sparkSession if call_rows is not None else None
        if spark is None:
            from pyspark.sql import SparkSession
            spark = SparkSession.getActiveSession()
        saved = spark.read.parquet(resume_from)
        if resume_stage == STAGE_ONE:
            stage_one, stage_two = saved.select(*STAGE_ONE_COLUMNS), None
        else:
            stage_one, stage_two = None, saved.select(*STAGE_TWO_COLUMNS)
    else:
        if call_rows is None:
            raise ValueError("call_rows is required unless resuming")
        stage_one, stage_two = concatenated_calls(call_rows), None

    if stage_two is None:
        if save_stage_one is not None:
            stage_one = save_stage(stage_one, save_stage_one)
        stage_two = clean_calls(stage_one)
        if save_stage_two is not None:
            stage_two = save_stage(stage_two, save_stage_two, partition_by=["id_diseno"])

    return tables_from_stage_two(stage_two, release_date, ref_build)
