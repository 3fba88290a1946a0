"""Every job that has a DuckDB statement of its result gives the same rows as it.

Runs on the smallest folder and on the folder of odd rows (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort_sql, findings_sql, ingest_sql, naming_sql, new_patients_sql, panels_sql, submission_sql, upkeep_sql, vcf_sql
from helpers import data_dir, diff_rows, duck_with_views, sql_rows

CASES = {
    "extract_clinvar_ids": (jobs.extract_clinvar_ids, ingest_sql.EXTRACT_CLINVAR_IDS_SQL),
    "encode_genotypes": (jobs.encode_genotypes, ingest_sql.ENCODE_GENOTYPES_SQL),
    "harmonize_depths": (jobs.harmonize_depths, ingest_sql.HARMONIZE_DEPTHS_SQL),
    "caller_flags": (jobs.caller_flags, ingest_sql.CALLER_FLAGS_SQL),
    "sample_and_run": (jobs.sample_and_run, ingest_sql.SAMPLE_AND_RUN_SQL),
    "concatenated_calls": (jobs.concatenated_calls, ingest_sql.CONCATENATED_CALLS_SQL),
    "clean_calls": (jobs.clean_calls, ingest_sql.CLEAN_CALLS_SQL),
    "ingest_quality_table": (jobs.ingest_quality_table, ingest_sql.QUALITY_TABLE_SQL),
    "ingest_variant_table": (jobs.ingest_variant_table, ingest_sql.VARIANT_TABLE_SQL),
    "ingest_clinvar_table": (jobs.ingest_clinvar_table, ingest_sql.CLINVAR_TABLE_SQL),
    "ingest_calls_resume": (jobs.ingest_calls_resume, ingest_sql.QUALITY_TABLE_SQL),
    "quality_calls": (jobs.quality_calls, ingest_sql.QUALITY_CALLS_SQL),
    "panel_gene_tokens": (jobs.panel_gene_tokens, panels_sql.PANEL_GENE_TOKENS_SQL),
    "build_panel_designs": (jobs.build_panel_designs, panels_sql.DISENO_SQL),
    "population_frequency": (jobs.population_frequency, cohort_sql.POPULATION_FREQUENCY_SQL),
    "cohort_frequency_all_designs": (jobs.cohort_frequency_all_designs, cohort_sql.COHORT_FREQUENCY_ALL_SQL),
    "cohort_sizes": (jobs.cohort_sizes, cohort_sql.COHORT_SIZES_SQL),
    "cohort_calls": (jobs.cohort_calls, cohort_sql.COHORT_CALLS_SQL),
    "carrier_counts": (jobs.carrier_counts, cohort_sql.CARRIER_COUNTS_SQL),
    "annotated_carriers": (jobs.annotated_carriers, cohort_sql.ANNOTATED_CARRIERS_SQL),
    "genomic_descriptions": (jobs.genomic_descriptions, naming_sql.GENOMIC_DESCRIPTIONS_SQL),
    "repair_clinvar_names": (jobs.repair_clinvar_names, naming_sql.REPAIR_CLINVAR_NAMES_SQL),
    "build_hgvs_lookup": (jobs.build_hgvs_lookup, naming_sql.HGVS_LOOKUP_SQL),
    "normalize_names": (jobs.normalize_names, naming_sql.NORMALIZE_NAMES_SQL),
    "check_gene_symbols": (jobs.check_gene_symbols, naming_sql.CHECK_GENE_SYMBOLS_SQL),
    "cohort_frequency_export": (jobs.cohort_frequency_export, cohort_sql.POPULATION_FREQUENCY_SQL),
    "submission_candidates": (jobs.submission_candidates, submission_sql.SUBMISSION_CANDIDATES_SQL),
    "submission_variant_sheet": (jobs.submission_variant_sheet, submission_sql.SUBMISSION_VARIANT_SHEET_SQL),
    "submission_evidence_sheet": (jobs.submission_evidence_sheet, submission_sql.SUBMISSION_EVIDENCE_SHEET_SQL),
    "submission_rejected_hgvs": (jobs.submission_rejected_hgvs, submission_sql.SUBMISSION_REJECTED_HGVS_SQL),
    "submission_rejected_significance": (jobs.submission_rejected_significance,
                                         submission_sql.SUBMISSION_REJECTED_SIGNIFICANCE_SQL),
    "submission_significance_counts": (jobs.submission_significance_counts,
                                       submission_sql.SUBMISSION_SIGNIFICANCE_COUNTS_SQL),
    "parse_submitter_reports": (jobs.parse_submitter_reports, submission_sql.SUBMITTER_REPORTS_SQL),
    "reconcile_report_accessions": (jobs.reconcile_report_accessions, submission_sql.REPORT_ACCESSIONS_SQL),
    "reconcile_report_clinvar": (jobs.reconcile_report_clinvar, submission_sql.REPORT_CLINVAR_SQL),
    "reconcile_report_variant_ids": (jobs.reconcile_report_variant_ids, submission_sql.REPORT_VARIANT_IDS_SQL),
    "load_patients": (jobs.load_patients, upkeep_sql.LOAD_PATIENTS_SQL),
    "load_runs": (jobs.load_runs, upkeep_sql.LOAD_RUNS_SQL),
    "dedup_quality_rows": (jobs.dedup_quality_rows, upkeep_sql.DEDUP_QUALITY_ROWS_SQL),
    "upsert_variants": (jobs.upsert_variants, upkeep_sql.UPSERT_VARIANTS_SQL),
    "upsert_clinvar": (jobs.upsert_clinvar, upkeep_sql.UPSERT_CLINVAR_SQL),
    "merge_report_clinvar": (jobs.merge_report_clinvar, upkeep_sql.MERGE_REPORT_CLINVAR_SQL),
    "apply_clinvar_ids": (jobs.apply_clinvar_ids, upkeep_sql.APPLY_CLINVAR_IDS_SQL),
    "warehouse_column_violations": (jobs.warehouse_column_violations, upkeep_sql.WAREHOUSE_COLUMN_VIOLATIONS_SQL),
    "warehouse_key_violations": (jobs.warehouse_key_violations, upkeep_sql.WAREHOUSE_KEY_VIOLATIONS_SQL),
    "warehouse_orphan_rows": (jobs.warehouse_orphan_rows, upkeep_sql.WAREHOUSE_ORPHAN_ROWS_SQL),
    "vcf_to_call_table": (jobs.vcf_to_call_table, vcf_sql.VCF_CALL_TABLE_SQL),
    "vcf_to_quality_table": (jobs.vcf_to_quality_table, vcf_sql.VCF_QUALITY_TABLE_SQL),
    "design_caller_concordance": (jobs.design_caller_concordance, cohort_sql.DESIGN_CALLER_CONCORDANCE_SQL),
    "run_quality_summary": (jobs.run_quality_summary, cohort_sql.RUN_QUALITY_SUMMARY_SQL),
    "variant_run_recurrence": (jobs.variant_run_recurrence, cohort_sql.VARIANT_RUN_RECURRENCE_SQL),
    "cohort_frequency_trend": (jobs.cohort_frequency_trend, findings_sql.COHORT_FREQUENCY_TREND_SQL),
    "covered_frequency": (jobs.covered_frequency, findings_sql.COVERED_FREQUENCY_SQL),
    "pathogenic_findings": (jobs.pathogenic_findings, findings_sql.PATHOGENIC_FINDINGS_SQL),
    "reclassified_findings": (jobs.reclassified_findings, findings_sql.RECLASSIFIED_FINDINGS_SQL),
    "resubmission_plan": (jobs.resubmission_plan, findings_sql.RESUBMISSION_PLAN_SQL),
    "ingest_split_calls": (jobs.ingest_split_calls, ingest_sql.SPLIT_QUALITY_TABLE_SQL),
    "cohort_frequency_levels": (jobs.cohort_frequency_levels, cohort_sql.COHORT_FREQUENCY_LEVELS_SQL),
    "frequency_vcf_export": (jobs.frequency_vcf_export, cohort_sql.FREQUENCY_VCF_SQL),
    "orphan_id_suggestions": (jobs.orphan_id_suggestions, upkeep_sql.ORPHAN_ID_SUGGESTIONS_SQL),
    "load_warehouse_tables": (jobs.load_warehouse_tables, upkeep_sql.LOAD_TABLES_SQL),
    "virtual_panel_calls": (jobs.virtual_panel_calls, new_patients_sql.VIRTUAL_PANEL_CALLS_SQL),
    "rare_variant_shortlist": (jobs.rare_variant_shortlist, new_patients_sql.RARE_VARIANT_SHORTLIST_SQL),
    "warehouse_type_violations": (jobs.warehouse_type_violations, findings_sql.WAREHOUSE_TYPE_VIOLATIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = df.collect()
    expected = sql_rows(duck_with_views(folder), sql, df.columns)
    assert not diff_rows(got, expected), diff_rows(got, expected)
