"""Submission and report reconciliation stated in DuckDB SQL over the input tables as views."""

from __future__ import annotations

from cohortlens.operators.filters import SUBMITTABLE_SIGNIFICANCE
from cohortlens.plans.naming_sql import (
    GENE_HITS_SUMMARY_SQL, NORMALIZE_NAMES_SQL, CLEANED_GENE_SQL, checked_gene_sql,
)
from cohortlens.plans.submission import EVIDENCE_SHEET_COLUMNS, VARIANT_SHEET_COLUMNS

_VK = "ref_build, cromosoma, posicion, referencia, alternativo"
_NAMED_COLUMNS = (f"{_VK}, tipo, gen, id_clinvar, CLNHGVS, cantidad_pacientes, frecuencia, CLNSIG, variante, HGVS")
_ALLOWED = ", ".join(f"'{s}'" for s in SUBMITTABLE_SIGNIFICANCE)

SUBMISSION_CANDIDATES_SQL = f"""
WITH named AS ({NORMALIZE_NAMES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY HGVS ORDER BY frecuencia DESC, cantidad_pacientes DESC, ref_build, cromosoma, posicion,
        referencia, alternativo, CLNSIG ASC NULLS FIRST, CLNHGVS ASC NULLS FIRST) AS rn
    FROM named WHERE HGVS <> ''
),
top AS (SELECT *, {CLEANED_GENE_SQL} AS cleaned FROM ranked WHERE rn = 1),
h AS ({GENE_HITS_SUMMARY_SQL})
SELECT ref_build, cromosoma, posicion, referencia, alternativo, tipo,
       {checked_gene_sql('top.cleaned', 'h.mismatch')} AS gen, id_clinvar, CLNHGVS, cantidad_pacientes, frecuencia,
       CLNSIG, variante, HGVS, coalesce(CLNSIG IN ({_ALLOWED}), false) AS accepted
FROM top LEFT JOIN h ON h.query = top.cleaned
"""

_ACCEPTED = f"(SELECT * FROM ({SUBMISSION_CANDIDATES_SQL}) WHERE accepted)"


def _sheet(values: dict[str, str], columns: list[str]) -> str:
    return ", ".join(f"{values.get(c, 'CAST(NULL AS VARCHAR)')} AS {c}" for c in columns)


SUBMISSION_VARIANT_SHEET_SQL = "SELECT " + _sheet({
    "HGVS": "HGVS",
    "Preferred_condition_name": "'not specified'",
    "Germline_classification": "'Benign'",
    "Date_last_evaluated": "'2024-05-01'",
    "Comment_CS": ("'This variant is classified as Benign based on local population frequency. This variant was "
                   "detected in ' || CAST(frecuencia AS VARCHAR) || '% of patients studied in a panel designed for "
                   "genetic disorders. Number of patients: ' || CAST(cantidad_pacientes AS VARCHAR) || "
                   "'. Only high quality variants are reported.'"),
    "Gene_symbol": "gen",
}, VARIANT_SHEET_COLUMNS) + f" FROM {_ACCEPTED}"

SUBMISSION_EVIDENCE_SHEET_SQL = "SELECT " + _sheet({
    "HGVS": "HGVS",
    "Preferred_condition_name": "'not specified'",
    "Collection_method": "'clinical testing'",
    "Allele_origin": "'germline'",
    "Affected_status": "'no'",
    "Sex": "'mixed'",
    "Age_range": "'<18'",
    "N_individuals": "cantidad_pacientes",
}, EVIDENCE_SHEET_COLUMNS) + f" FROM {_ACCEPTED}"

SUBMISSION_REJECTED_HGVS_SQL = f"""
SELECT {_NAMED_COLUMNS} FROM ({NORMALIZE_NAMES_SQL}) WHERE HGVS IS NULL OR HGVS = ''
"""

SUBMISSION_REJECTED_SIGNIFICANCE_SQL = f"""
SELECT {_NAMED_COLUMNS} FROM ({SUBMISSION_CANDIDATES_SQL}) WHERE NOT accepted
"""

SUBMISSION_SIGNIFICANCE_COUNTS_SQL = f"SELECT CLNSIG, count(*) AS count FROM {_ACCEPTED} GROUP BY CLNSIG"

# --------------------------------------------------------------- returned reports

_FILE_NAME = r"string_split_regex(path, '[/\\]')[-1]"

SUBMITTER_REPORTS_SQL = f"""
WITH comments AS (SELECT * FROM report_lines WHERE starts_with(line, '#')),
hdr AS (SELECT path, arg_max(line, line_no) AS header FROM comments GROUP BY path),
dl AS (SELECT path, arg_max(line, line_no) AS date_line FROM comments WHERE contains(line, 'Date:') GROUP BY path),
files AS (
    SELECT hdr.path, string_split(regexp_replace(hdr.header, '^#', ''), chr(9)) AS names,
           TRY_CAST(trim(split_part(dl.date_line, 'Date:', 2)) AS DATE) AS report_date,
           split_part({_FILE_NAME.replace('path', 'hdr.path')}, '_', 1) AS submission_id
    FROM hdr LEFT JOIN dl ON dl.path = hdr.path
),
recs AS (SELECT path, line_no, string_split(line, chr(9)) AS f FROM report_lines WHERE NOT starts_with(line, '#'))
SELECT r.path, r.line_no, files.submission_id, files.report_date,
       NULLIF(r.f[list_position(files.names, 'VariationID')], '') AS VariationID,
       NULLIF(r.f[list_position(files.names, 'SCV')], '') AS SCV,
       NULLIF(r.f[list_position(files.names, 'Your_variant_description_HGVS')], '') AS Your_variant_description_HGVS,
       NULLIF(r.f[coalesce(list_position(files.names, 'Clinical_significance'),
                           list_position(files.names, 'Germline_classification'))], '') AS classification,
       CAST(TRY_STRPTIME(NULLIF(r.f[list_position(files.names, 'Date_last_evaluated')], ''), '%m/%d/%y') AS DATE)
           AS Date_last_evaluated,
       NULLIF(r.f[list_position(files.names, 'Submitted_gene')], '') AS Submitted_gene,
       NULLIF(r.f[list_position(files.names, 'Status')], '') AS Status,
       NULLIF(r.f[list_position(files.names, 'Info')], '') AS Info
FROM recs r JOIN files ON files.path = r.path
"""

REPORT_ACCESSIONS_SQL = f"""
SELECT SCV AS id_submission, VariationID AS id_clinvar, CAST(NULL AS TIMESTAMP) AS created_at
FROM ({SUBMITTER_REPORTS_SQL})
"""

REPORT_CLINVAR_SQL = f"""
SELECT VariationID AS id_clinvar, classification AS CLNSIG, Your_variant_description_HGVS AS CLNHGVS,
       report_date AS clinvar_date, CAST(NULL AS TIMESTAMP) AS last_update
FROM ({SUBMITTER_REPORTS_SQL})
"""

REPORT_VARIANT_IDS_SQL = f"""
WITH named AS ({NORMALIZE_NAMES_SQL}),
one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_VK} ORDER BY HGVS) AS rn FROM named WHERE HGVS <> '')
    WHERE rn = 1
),
reported AS (SELECT * FROM ({REPORT_CLINVAR_SQL}) WHERE CLNHGVS <> '')
SELECT one.ref_build, one.cromosoma, one.posicion, one.referencia, one.alternativo, reported.id_clinvar,
       CAST(NULL AS TIMESTAMP) AS created_at
FROM one JOIN reported ON reported.CLNHGVS = one.HGVS
"""

SUBMISSION_OUTCOMES_SQL = f"""
WITH named AS ({NORMALIZE_NAMES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY HGVS ORDER BY frecuencia DESC, cantidad_pacientes DESC, {_VK}, CLNSIG ASC NULLS FIRST, CLNHGVS ASC NULLS FIRST) AS rn
    FROM named
),
o AS (
    SELECT *, CASE WHEN coalesce(HGVS, '') = '' THEN 'no_name' WHEN rn > 1 THEN 'duplicate_name'
                   WHEN coalesce(CLNSIG IN ({_ALLOWED}), false) THEN 'submitted' ELSE 'rejected_significance' END AS outcome
    FROM ranked
)
SELECT {_VK}, CLNSIG, CLNHGVS, HGVS, outcome, CASE WHEN outcome = 'submitted' THEN row_number() OVER (
           PARTITION BY outcome ORDER BY frecuencia DESC, cantidad_pacientes DESC, {_VK}, CLNSIG ASC NULLS FIRST, CLNHGVS ASC NULLS FIRST)
       END AS sheet_row
FROM o
"""
