"""Ready-to-run jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds the
inputs as ``<name>.parquet`` (``call_rows``, ``runs``, ``patients``, ...).  The
job builds what it needs from them with the ``plans`` modules, writes the
files the step produces (below the session's checkpoint folder) and returns
the result as a DataFrame.

The fixed parameters are the ones of the hospital's routine run: ClinVar
release 2024-04-04, cohort Helicap / 2023 / Todos, thresholds DP >= 50,
alternate reads >= 25 and 20% of patients, load time 2024-05-01 00:00:00,
condition "genetic disorders".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import callers, depths, genotype, hgvs, ids, paths
from cohortlens.operators.filters import quality_calls as _quality_calls
from cohortlens.plans import cohort, ingest, panels
from cohortlens.plans.warehouse import build_warehouse
from cohortlens.schemas import VK, columns
from cohortlens.session import work_dir
from cohortlens.sources.tables import Inputs

RELEASE_DATE = "2024-04-04"
LOAD_TIME = "2024-05-01 00:00:00"
EVALUATION_DATE = "2024-05-01"
CONDITION = "genetic disorders"
COHORT_EMPRESA, COHORT_ANIO, COHORT_LABORATORIO = "Helicap", 2023, "Todos"


def _warehouse(spark: SparkSession, tables_dir: str, with_reports: bool = False):
    """The warehouse built from the inputs, with the cleaned calls saved once.

    Every table derived from the calls reads the saved stage two (laid out
    by design), so the raw call rows are read and deduplicated only once per
    job and cohort filters read only their designs' folders.
    """
    return _warehouse_and_calls(spark, tables_dir, with_reports)[0]


def _warehouse_and_calls(spark: SparkSession, tables_dir: str, with_reports: bool = False):
    """The warehouse, and the saved cleaned calls it was built from."""
    out = work_dir(spark, "warehouse")
    inputs = Inputs(spark, tables_dir)
    ingested = ingest.ingest_calls(inputs.call_rows, RELEASE_DATE, save_stage_two=f"{out}/stage_two")
    return build_warehouse(inputs, RELEASE_DATE, with_reports=with_reports, ingested=ingested), ingested.stage_two


def _normalized_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.null_missing_text(Inputs(spark, tables_dir).call_rows)


# ---------------------------------------------------------------- column rules


def extract_clinvar_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ClinVar id of every distinct ID field of the calls."""
    ids_ = _normalized_calls(spark, tables_dir).select("ID").filter(F.col("ID").isNotNull()).distinct()
    return ids_.select("ID", ids.clinvar_id(F.col("ID")).alias("id_clinvar"))


def encode_genotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allele-index code of every distinct (GT, REF, ALT) of the calls."""
    c = F.col
    gts = _normalized_calls(spark, tables_dir).select("GT", "REF", "ALT").filter(c("GT").isNotNull()).distinct()
    return gts.select(
        "GT", "REF", "ALT",
        genotype.encode_genotype(c("GT"), c("REF"), c("ALT")).alias("raw_code"),
        genotype.encode_genotype_filled(c("GT"), c("REF"), c("ALT")).alias("code"),
    )


def harmonize_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference, alternate and total depth of every call line."""
    c = F.col
    calls = _normalized_calls(spark, tables_dir).select("path", "line_no", "AD", "AO", "RO", "NR", "NV", "DP")
    calls = calls.dropDuplicates(["path", "line_no"])
    with_depths = calls.withColumns({
        "Ref_depth": depths.reference_depth(c("NR"), c("RO"), c("AD")),
        "Alt_depth": depths.alternate_depth(c("NV"), c("AO"), c("AD")),
    })
    return with_depths.select(
        "path", "line_no", "Ref_depth", "Alt_depth",
        depths.total_depth(c("DP"), c("Ref_depth"), c("Alt_depth")).alias("DP_total"),
    )


def caller_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known callers named by every distinct caller-set text, and how many."""
    sets = _normalized_calls(spark, tables_dir).select("set").distinct()
    flags = callers.caller_flags(F.col("set"))
    return sets.select(
        "set", *[flags[n].alias(n) for n in ["deepvariant", "freebayes", "haplotypecaller", "platypus", "samtools"]],
        callers.caller_count(flags).alias("cantidad"),
    )


def sample_and_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient, run and design of every distinct call file path."""
    p = F.col("path")
    files = Inputs(spark, tables_dir).call_rows.select("path").distinct()
    return files.select(
        "path", paths.call_file_patient(p).alias("id_genomica"), paths.call_file_run(p).alias("id_corrida"),
        paths.call_file_design(p).alias("id_diseno"),
    )


def genomic_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomic description of every stored variant, as sent to the name normaliser."""
    c = F.col
    store = Inputs(spark, tables_dir).variant_store
    return store.select(*VK, hgvs.genomic_description(*[c(k) for k in VK]).alias("variante"))


def repair_clinvar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ClinVar names with their repeat notation repaired."""
    store = Inputs(spark, tables_dir).clinvar_store
    return store.select("id_clinvar", "CLNHGVS", hgvs.repair_hgvs_repeat(F.col("CLNHGVS")).alias("repaired"))


# ---------------------------------------------------------------- ingestion


def concatenated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one of call ingestion, saved as its checkpoint."""
    stage = ingest.concatenated_calls(Inputs(spark, tables_dir).call_rows)
    return ingest.save_stage(stage, work_dir(spark, "stage_one"))


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two of call ingestion, saved as its checkpoint."""
    stage = ingest.clean_calls(ingest.concatenated_calls(Inputs(spark, tables_dir).call_rows))
    return ingest.save_stage(stage, work_dir(spark, "stage_two"))


def _ingest_and_write(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Runs ingestion once, saving stage two, and writes the three tables."""
    out = work_dir(spark, "ingest")
    result = ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE,
                                 save_stage_two=f"{out}/stage_two")
    return {name: ingest.save_stage(getattr(result, name), f"{out}/{name}") for name in ("calidades", "variantes", "clinvar")}


def ingest_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``calidades`` table (the ``variantes`` and ``clinvar`` tables are written alongside)."""
    return _ingest_and_write(spark, tables_dir)["calidades"]


def ingest_variant_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``variantes`` table."""
    out = work_dir(spark, "variantes")
    table = ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE).variantes
    table.write.parquet(out)
    return spark.read.parquet(out)


def ingest_clinvar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``clinvar`` table of the calls, release 2024-04-04, with the placeholder records."""
    out = work_dir(spark, "clinvar")
    table = ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE).clinvar
    table.write.parquet(out)
    return spark.read.parquet(out)


def ingest_calls_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion stopped after stage one and after stage two, resumed from each save.

    Both resumed runs must give the same ``calidades`` rows; the run resumed
    from stage two writes the three tables and its ``calidades`` is returned.
    """
    out = work_dir(spark, "resume")
    call_rows = Inputs(spark, tables_dir).call_rows
    ingest.save_stage(ingest.concatenated_calls(call_rows), f"{out}/stage_one")
    from_one = ingest.ingest_calls(None, RELEASE_DATE, resume_from=f"{out}/stage_one", resume_stage=ingest.STAGE_ONE,
                                   save_stage_two=f"{out}/stage_two")
    from_two = ingest.ingest_calls(None, RELEASE_DATE, resume_from=f"{out}/stage_two", resume_stage=ingest.STAGE_TWO)
    for name in ("calidades", "variantes", "clinvar"):
        getattr(from_two, name).write.parquet(f"{out}/tables/{name}")
    from_one.calidades.write.parquet(f"{out}/from_stage_one/calidades")
    return spark.read.parquet(f"{out}/tables/calidades")


def ingest_split_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``calidades`` table with a row for each alternate allele of a site, instead of dropping such sites."""
    from cohortlens.plans.alleles import split_alleles
    calls = ingest.clean_calls(split_alleles(ingest.concatenated_calls(Inputs(spark, tables_dir).call_rows)))
    return ingest.save_stage(ingest.quality_table(calls).select(*columns("calidades")), work_dir(spark, "split_calidades"), ["id_diseno"])


def _calidades_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``calidades`` as a plan over the call rows, for jobs that read it once (nothing to share)."""
    return ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE).calidades


def quality_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``calidades`` rows with good support (DP >= 50, 25 alternate reads, passing filter)."""
    return _quality_calls(_calidades_once(spark, tables_dir))


def dedup_quality_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ``calidades`` batch reduced to one row per primary key, first call kept, written anew."""
    from cohortlens.operators.upkeep import dedup_quality_batch
    stage_two = ingest.clean_calls(ingest.concatenated_calls(Inputs(spark, tables_dir).call_rows))
    batch = dedup_quality_batch(stage_two)
    out = work_dir(spark, "calidades_dedup")
    batch.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- panels


def panel_gene_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene symbols each panel BED names, Ensembl ids resolved."""
    inputs = Inputs(spark, tables_dir)
    return panels.panel_gene_tokens(inputs.panel_regions, inputs.gene_ids)


def build_panel_designs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``diseno`` table, written."""
    inputs = Inputs(spark, tables_dir)
    designs = panels.build_designs(inputs.panel_manifest, inputs.panel_regions, inputs.gene_ids)
    out = work_dir(spark, "diseno")
    designs.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- cohorts


def population_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common good-quality variants of the cohort Helicap / 2023 / Todos, annotated."""
    w, calls = _warehouse_and_calls(spark, tables_dir)
    return cohort.population_frequency(w.calidades, w.corrida, w.diseno, w.paciente,
                                       lambda keys: ingest.variant_table(calls, only=keys), w.clinvar,
                                       COHORT_EMPRESA, COHORT_ANIO, COHORT_LABORATORIO)


def cohort_frequency_all_designs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population frequency of every cohort at once."""
    w, calls = _warehouse_and_calls(spark, tables_dir)
    return cohort.cohort_frequency_all(w.calidades, w.corrida, w.diseno, w.paciente,
                                       lambda keys: ingest.variant_table(calls, only=keys), w.clinvar)


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designs, registered patients and calls of every cohort."""
    w = _warehouse(spark, tables_dir)
    return cohort.cohort_summary(w.calidades, w.corrida, w.diseno, w.paciente)


def cohort_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``calidades`` rows of the cohort Helicap / 2023 / Todos."""
    w = _warehouse(spark, tables_dir)
    designs = cohort.select_cohort(cohort.cohort_of_designs(w.diseno), COHORT_EMPRESA, COHORT_ANIO, COHORT_LABORATORIO)
    return cohort.cohort_calls(w.calidades, w.corrida, designs, keep_cohort=False).select(*columns("calidades"))


def carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients with a good-quality call of each variant in the cohort, before any threshold."""
    w = _warehouse(spark, tables_dir)
    designs = cohort.select_cohort(cohort.cohort_of_designs(w.diseno), COHORT_EMPRESA, COHORT_ANIO, COHORT_LABORATORIO)
    calls = cohort.cohort_calls(w.calidades, w.corrida, designs, keep_cohort=False)
    return cohort.carrier_counts(_quality_calls(calls), [])


def approx_carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per design and variant over good-quality calls."""
    return cohort.approx_carrier_counts(_calidades_once(spark, tables_dir))


def annotated_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every variant with its design-wide good-quality patient count and ClinVar annotation."""
    w = _warehouse(spark, tables_dir)
    return cohort.annotated_carriers(w.calidades, w.variantes, w.clinvar)


def cohort_frequency_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort frequency result written as one ordered tab-separated export (NA for null);
    returns its rows."""
    result = ingest.save_stage(population_frequency(spark, tables_dir), work_dir(spark, "frequency"))
    cohort.write_frequency_export(result, work_dir(spark, "frequency_export"))
    return result


def cohort_frequency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every variant in every cohort, by the year of the runs."""
    from cohortlens.plans import coverage
    w = _warehouse(spark, tables_dir)
    return coverage.frequency_by_year(w.calidades, w.corrida, w.diseno, w.paciente)


def cohort_frequency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every variant at every level of cohort, counted from an index of carriers."""
    from cohortlens.plans import carrier_index
    w = _warehouse(spark, tables_dir)
    index = carrier_index.add_runs(w.calidades, work_dir(spark, "carrier_index"), new=True)
    return carrier_index.frequency_by_level(index, w.corrida, w.diseno, w.paciente)


def frequency_vcf_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequency of every variant in the whole hospital, written as one sorted VCF file; returns its records."""
    from cohortlens.plans.frequency_vcf import write_frequency_vcf
    whole = cohort_frequency_levels(spark, tables_dir).filter("empresa IS NULL AND anio IS NULL AND laboratorio IS NULL")
    return write_frequency_vcf(whole, f"{work_dir(spark, 'frequency_vcf')}/frequencies.vcf")


def frequency_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact bounds of every variant's share in every cohort, and whether it is certainly common or rare."""
    from cohortlens.plans import certainty
    w = _warehouse(spark, tables_dir)
    return certainty.frequency_certainty(w.calidades, w.corrida, w.diseno, w.paciente)


def carrier_growth_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated carriers of every variant after each further year of runs, from merged sketches."""
    from cohortlens.plans import growth
    w = _warehouse(spark, tables_dir)
    return growth.carriers_by_year(w.calidades, w.corrida, work_dir(spark, "carrier_sketches"))


def covered_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every variant over all designs, among patients whose panel covers it."""
    from cohortlens.plans import coverage
    w, inputs = _warehouse(spark, tables_dir), Inputs(spark, tables_dir)
    return coverage.covered_frequency(w.calidades, w.corrida, w.paciente, inputs.panel_manifest, inputs.panel_regions)


def pathogenic_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's good-quality calls of variants that ClinVar holds (likely) pathogenic."""
    from cohortlens.operators import upkeep
    from cohortlens.plans import findings
    w, calls = _warehouse_and_calls(spark, tables_dir)
    patients, _ = upkeep.load_patients(Inputs(spark, tables_dir).patients, LOAD_TIME)
    return findings.pathogenic_findings(calls, w.calidades, w.clinvar, patients)


def reclassified_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with a variant that the new ClinVar release classifies differently from the stored one."""
    from cohortlens.operators import upkeep
    from cohortlens.plans import findings
    w, inputs = _warehouse(spark, tables_dir), Inputs(spark, tables_dir)
    patients, _ = upkeep.load_patients(inputs.patients, LOAD_TIME)
    variants = upkeep.upsert_keep_stored(inputs.variant_store, w.variantes, VK, LOAD_TIME)
    clinvar = upkeep.upsert_newer(inputs.clinvar_store, w.clinvar, "id_clinvar", "clinvar_date", LOAD_TIME, _clinvar_order())
    return findings.reclassified_findings(w.calidades, variants, inputs.clinvar_store, clinvar, patients)


# ---------------------------------------------------------------- names and submission


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort candidates for naming: the population frequency rows, saved once."""
    out = work_dir(spark, "candidates")
    return ingest.save_stage(population_frequency(spark, tables_dir), out)


def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlens.plans import naming
    named = naming.normalize_names(_candidates(spark, tables_dir), Inputs(spark, tables_dir).hgvs_responses)
    return ingest.save_stage(named, work_dir(spark, "named"))


def build_hgvs_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard name each stored normaliser answer gives, or null."""
    from cohortlens.plans import naming
    return naming.build_hgvs_lookup(Inputs(spark, tables_dir).hgvs_responses)


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort candidates with genomic description and standard name, written as CSV."""
    from cohortlens.sources.delimited import write_delimited
    named = _named(spark, tables_dir)
    write_delimited(named, work_dir(spark, "normalized_csv"), sep=",")
    return named


def _submission(spark: SparkSession, tables_dir: str):
    from cohortlens.plans import submission
    return submission.prepare_submission(_named(spark, tables_dir), Inputs(spark, tables_dir).gene_hits,
                                         CONDITION, EVALUATION_DATE)


def _write_csv_and_return(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from cohortlens.sources.delimited import write_delimited
    out = work_dir(spark, name)
    write_delimited(df, out, sep=",")
    return df


def submission_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate per standard name with cleaned, checked gene and an accepted flag."""
    return _submission(spark, tables_dir).candidates


def submission_variant_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant sheet of the submission, written as CSV."""
    return _write_csv_and_return(spark, _submission(spark, tables_dir).variant_sheet, "variant_sheet")


def submission_evidence_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experimental-evidence sheet of the submission, written as CSV."""
    return _write_csv_and_return(spark, _submission(spark, tables_dir).evidence_sheet, "evidence_sheet")


def submission_rejected_hgvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates without a standard name, written as CSV even when empty."""
    return _write_csv_and_return(spark, _submission(spark, tables_dir).rejected_hgvs, "rejected_hgvs")


def submission_rejected_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top candidates whose significance is not on the allow-list, written as CSV."""
    return _write_csv_and_return(spark, _submission(spark, tables_dir).rejected_significance, "rejected_significance")


def submission_significance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted candidates per significance label, written as CSV."""
    return _write_csv_and_return(spark, _submission(spark, tables_dir).significance_counts, "significance_counts")


def check_gene_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored gene name cleaned and checked against gene search results."""
    from cohortlens.plans import submission
    inputs = Inputs(spark, tables_dir)
    genes_ = inputs.variant_store.select("gen").distinct()
    return submission.check_gene_symbols(genes_, inputs.gene_hits, "gen", cleaned_as="cleaned",
                                         checked_as="checked").select("gen", "cleaned", "checked")


def resubmission_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the cohort's next submission adds, updates and leaves to review; its variant sheet is written as CSV."""
    from cohortlens.plans import submission
    accepted = _submission(spark, tables_dir).candidates.filter("accepted").drop("accepted")
    plan = ingest.save_stage(submission.plan_resubmission(accepted, _records(spark, tables_dir)), work_dir(spark, "resubmission"))
    due = plan.filter(F.col("action") != "review").withColumn("Novel_or_Update", F.col("action"))
    _write_csv_and_return(spark, submission.variant_sheet(due, CONDITION, EVALUATION_DATE), "resubmission_sheet")
    return plan.select("HGVS", "ClinVarAccession", "action", "published", "cantidad_pacientes", "frecuencia")


# ---------------------------------------------------------------- returned reports


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlens.plans import reconcile
    return reconcile.parse_reports(Inputs(spark, tables_dir).report_lines)


def parse_submitter_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of the returned submitter reports."""
    return _records(spark, tables_dir)


def reconcile_report_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reporte_clinvar`` update rows, written."""
    from cohortlens.plans import reconcile
    rows = reconcile.report_accessions(_records(spark, tables_dir))
    return ingest.save_stage(rows, work_dir(spark, "reporte_clinvar_update"))


def reconcile_report_clinvar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``clinvar`` update rows from the reports, written."""
    from cohortlens.plans import reconcile
    rows = reconcile.report_clinvar_rows(_records(spark, tables_dir))
    return ingest.save_stage(rows, work_dir(spark, "clinvar_update"))


def reconcile_report_variant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant keys matched to their new ClinVar ids through the reported names, written."""
    from cohortlens.plans import reconcile
    matches = reconcile.match_reported_variants(_named(spark, tables_dir),
                                                reconcile.report_clinvar_rows(_records(spark, tables_dir)))
    return ingest.save_stage(matches, work_dir(spark, "variantes_update"))


# ---------------------------------------------------------------- loading


def _variant_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE).variantes


def upsert_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored variants plus the new keys of the ingested batch, written to a new location."""
    from cohortlens.operators.upkeep import upsert_keep_stored
    merged = upsert_keep_stored(Inputs(spark, tables_dir).variant_store, _variant_batch(spark, tables_dir), VK, LOAD_TIME)
    return ingest.save_stage(merged, work_dir(spark, "variantes_merged"))


def _clinvar_order():
    return [F.col("CLNSIG").asc_nulls_first(), F.col("CLNHGVS").asc_nulls_first()]


def upsert_clinvar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ClinVar records merged with the ingested batch, newer or equal release winning."""
    from cohortlens.operators.upkeep import upsert_newer
    batch = ingest.ingest_calls(Inputs(spark, tables_dir).call_rows, RELEASE_DATE).clinvar
    merged = upsert_newer(Inputs(spark, tables_dir).clinvar_store, batch, "id_clinvar", "clinvar_date", LOAD_TIME,
                          _clinvar_order())
    return ingest.save_stage(merged, work_dir(spark, "clinvar_merged"))


def merge_report_clinvar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ClinVar records merged with the records of returned reports."""
    from cohortlens.operators.upkeep import upsert_newer
    from cohortlens.plans import reconcile
    c = F.col
    batch = reconcile.report_clinvar_rows(_records(spark, tables_dir))
    batch = batch.filter(c("id_clinvar").isNotNull() & c("CLNSIG").isNotNull() & c("CLNHGVS").isNotNull())
    order = [c("clinvar_date").desc_nulls_last()] + _clinvar_order()
    merged = upsert_newer(Inputs(spark, tables_dir).clinvar_store, batch, "id_clinvar", "clinvar_date", LOAD_TIME, order)
    return ingest.save_stage(merged, work_dir(spark, "clinvar_merged"))


def apply_clinvar_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged variants with the ClinVar ids the returned reports matched, written anew."""
    from cohortlens.operators import upkeep
    merged = upsert_variants(spark, tables_dir)
    matches = reconcile_report_variant_ids(spark, tables_dir)
    updated = upkeep.apply_clinvar_ids(merged, matches)
    return ingest.save_stage(updated, work_dir(spark, "variantes_updated"))


def load_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``paciente`` table from the supplied register; rule-breaking rows quarantined."""
    from cohortlens.operators import upkeep
    table, quarantine = upkeep.load_patients(Inputs(spark, tables_dir).patients, LOAD_TIME)
    out = work_dir(spark, "paciente")
    quarantine.write.parquet(f"{out}/quarantine")
    return ingest.save_stage(table, f"{out}/table")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``corrida`` table from the supplied register; over-long run ids quarantined."""
    from cohortlens.operators import upkeep
    table, quarantine = upkeep.load_runs(Inputs(spark, tables_dir).runs, LOAD_TIME)
    out = work_dir(spark, "corrida")
    quarantine.write.parquet(f"{out}/quarantine")
    return ingest.save_stage(table, f"{out}/table")


def load_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven tables written as import files, loaded from them, and what became of their rows."""
    from cohortlens.plans import table_load
    out = work_dir(spark, "table_load")
    table_load.write_import_files(_warehouse(spark, tables_dir, with_reports=True).tables(), f"{out}/import")
    return table_load.load_tables(spark, f"{out}/import", LOAD_TIME, f"{out}/warehouse")


# ---------------------------------------------------------------- rule checks


def warehouse_column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the built warehouse tables that break a NOT NULL or length rule, counted."""
    from cohortlens.operators.upkeep import column_violation_counts
    tables = _warehouse(spark, tables_dir, with_reports=True).tables()
    parts = [column_violation_counts(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied depth and date texts that aren't the number or day their column holds, counted."""
    from cohortlens.operators.upkeep import type_violations
    from cohortlens.sources.reports import report_headers
    c, inputs = F.col, Inputs(spark, tables_dir)
    texts = {
        "reads_ref": depths.reference_text(c("NR"), c("RO"), c("AD")),
        "reads_alt": depths.alternate_text(c("NV"), c("AO"), c("AD")),
        "DP": c("DP"),
    }
    calls = type_violations(ingest.concatenated_calls(inputs.call_rows), "calidades",
                            {name: (text, depths.whole_number(text)) for name, text in texts.items()})
    day = F.when(c("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c("report_date"))
    dates = type_violations(report_headers(inputs.report_lines), "clinvar", {"clinvar_date": (c("date_text"), day)})
    return ingest.save_stage(calls.unionByName(dates), work_dir(spark, "type_violations"))


def warehouse_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key values held by two or more rows of the built warehouse tables."""
    from cohortlens.operators.upkeep import key_violations
    tables = _warehouse(spark, tables_dir, with_reports=True).tables()
    parts = [key_violations(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows of each of the six foreign keys of the built warehouse tables."""
    from cohortlens.operators.upkeep import orphan_rows
    return orphan_rows(_warehouse(spark, tables_dir, with_reports=True).tables())


def orphan_id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered patients and runs that a call file with a mistyped id may belong to."""
    from cohortlens.operators.similar_ids import suggest_parents
    calls, inputs = _warehouse(spark, tables_dir).calidades, Inputs(spark, tables_dir)
    return suggest_parents(calls, inputs.patients, "id_genomica").unionByName(suggest_parents(calls, inputs.runs, "id_corrida"))


# ---------------------------------------------------------------- VCF text


def vcf_to_call_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw VCF text flattened into the flat call table, written per sample."""
    from cohortlens.plans import vcf_load
    from cohortlens.sources.call_files import write_call_table
    flat = ingest.save_stage(vcf_load.vcf_to_call_table(Inputs(spark, tables_dir).vcf_lines), work_dir(spark, "vcf_flat"))
    write_call_table(flat, work_dir(spark, "flat_call_table"))
    return flat


def vcf_to_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw VCF text of design 1 loaded into ``calidades`` rows through the flat call table."""
    from cohortlens.plans import vcf_load
    from cohortlens.sources.call_files import write_call_table
    flat = ingest.save_stage(vcf_load.vcf_to_call_table(Inputs(spark, tables_dir).vcf_lines), work_dir(spark, "vcf_flat"))
    write_call_table(flat, work_dir(spark, "flat_call_table"))
    calidades = vcf_load.vcf_to_quality_table(flat, design_id=1)
    return ingest.save_stage(calidades, work_dir(spark, "vcf_calidades"))


def virtual_panel_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every VCF that lie in the regions of each panel design."""
    from cohortlens.plans import new_patients, vcf_load
    inputs = Inputs(spark, tables_dir)
    flat = ingest.save_stage(vcf_load.vcf_to_call_table(inputs.vcf_lines), work_dir(spark, "vcf_flat"))
    found = new_patients.virtual_panel_calls(flat, inputs.panel_manifest, inputs.panel_regions)
    return found.select("id_diseno", "path", "line_no", "sample", "CHROM", "POS", "REF", "ALT", "FILTER", "SNPEFF_GENE_ID", "CLNSIG", "GT")


def rare_variant_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good-quality variants of newly sequenced patients that under 1% of the other patients carry."""
    from cohortlens.plans import new_patients, vcf_load
    inputs = Inputs(spark, tables_dir)
    flat = ingest.save_stage(vcf_load.vcf_to_call_table(inputs.vcf_lines), work_dir(spark, "vcf_flat"))
    new = ingest.save_stage(vcf_load.vcf_to_stage_two(flat, design_id=1), work_dir(spark, "new_calls"))
    hospital = ingest.save_stage(_calidades_once(spark, tables_dir), work_dir(spark, "calidades"))
    return new_patients.rare_variant_shortlist(new, hospital)


# ---------------------------------------------------------------- the whole loop


def full_warehouse_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole loop, VCF text to updated ClinVar ids, run twice; per cycle and table the
    row count and its NOT NULL / length, key and foreign key violations."""
    from cohortlens.plans.cycle import CycleSettings, full_cycle
    settings = CycleSettings(RELEASE_DATE, LOAD_TIME, EVALUATION_DATE, CONDITION,
                             COHORT_EMPRESA, COHORT_ANIO, COHORT_LABORATORIO)
    return full_cycle(Inputs(spark, tables_dir), work_dir(spark, "cycle"), settings)


# ---------------------------------------------------------------- quality views


def design_caller_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and good-quality calls per design and number of agreeing known callers."""
    from cohortlens.plans import quality
    return ingest.save_stage(quality.caller_concordance(_calidades_once(spark, tables_dir)), work_dir(spark, "caller_concordance"))


def run_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, good-quality calls and their share per run, design and patient."""
    from cohortlens.plans import quality
    return ingest.save_stage(quality.run_quality_summary(_calidades_once(spark, tables_dir)), work_dir(spark, "run_quality"))


def variant_run_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, designs and carriers of every variant with good-quality calls, and its largest
    share of one run's patients."""
    from cohortlens.plans import quality
    return quality.variant_run_recurrence(_warehouse(spark, tables_dir).calidades)
