"""Names and gene checks stated in DuckDB SQL over the input tables as views."""

from __future__ import annotations

from cohortlens.plans.cohort_sql import POPULATION_FREQUENCY_SQL

_ASSEMBLY = "(CASE ref_build WHEN 'hg38' THEN 'GRCh38' WHEN 'hg19' THEN 'GRCh37' END)"
VARIANTE_SQL = (
    f"{_ASSEMBLY} || '(chr' || cromosoma || '):g.' || CAST(posicion AS VARCHAR) || referencia || '>' || alternativo"
)


def repair_sql(col: str) -> str:
    return rf"regexp_replace({col}, '(\d+)([A-Z]+)(\d+)', '\1\2[\3]', 'g')"


GENOMIC_DESCRIPTIONS_SQL = f"""
SELECT ref_build, cromosoma, posicion, referencia, alternativo, {VARIANTE_SQL} AS variante FROM variant_store
"""

REPAIR_CLINVAR_NAMES_SQL = f"""
SELECT id_clinvar, CLNHGVS, {repair_sql('CLNHGVS')} AS repaired FROM clinvar_store
"""


def _transcript(desc: str) -> str:
    return f"(CASE WHEN strpos({desc}, '(') > 0 THEN replace(substr({desc}, strpos({desc}, '(') + 1), ')', '') END)"


HGVS_LOOKUP_SQL = f"""
WITH parsed AS (
    SELECT query,
           CASE WHEN json_valid(response) THEN json_extract_string(response, '$.normalized_description') END AS nd,
           CASE WHEN json_valid(response) THEN json_extract(response, '$.equivalent_descriptions.c[*]') END AS entries
    FROM hgvs_responses
),
chosen AS (
    SELECT query, nd,
           coalesce(list_filter(entries, lambda e: json_extract_string(e, '$.tag.details') = 'MANE Select')[1],
                    entries[1]) AS entry
    FROM parsed
)
SELECT query,
       CASE WHEN nd IS NOT NULL AND nd <> '' THEN nd
            ELSE {_transcript("json_extract_string(entry, '$.description')")} END AS hgvs
FROM chosen
"""

NORMALIZE_NAMES_SQL = f"""
WITH cand AS ({POPULATION_FREQUENCY_SQL}),
named AS (
    SELECT ref_build, cromosoma, posicion, referencia, alternativo, tipo, gen, id_clinvar,
           {repair_sql('CLNHGVS')} AS CLNHGVS, cantidad_pacientes, frecuencia, CLNSIG, {VARIANTE_SQL} AS variante
    FROM cand
),
lookup AS ({HGVS_LOOKUP_SQL})
SELECT n.*, CASE WHEN l1.hgvs <> '' THEN l1.hgvs
                 WHEN coalesce(n.CLNHGVS <> 'Dummy', true) AND l2.hgvs <> '' THEN l2.hgvs END AS HGVS
FROM named n LEFT JOIN lookup l1 ON l1.query = n.variante LEFT JOIN lookup l2 ON l2.query = n.CLNHGVS
"""

CLEANED_GENE_SQL = """(CASE WHEN gen IS NULL OR contains(gen, '-') THEN NULL
               WHEN split_part(gen, '.', 1) = 'DDX58' THEN 'RIGI' ELSE split_part(gen, '.', 1) END)"""

GENE_HITS_SUMMARY_SQL = """
SELECT query, bool_or(symbol IS DISTINCT FROM query) AS mismatch FROM gene_hits GROUP BY query
"""


def checked_gene_sql(cleaned: str, mismatch: str) -> str:
    return f"""(CASE WHEN NOT contains({cleaned}, ',') AND NOT starts_with({cleaned}, 'chr')
                     AND NOT regexp_full_match({cleaned}, '[0-9]+') AND coalesce({mismatch}, true) THEN NULL
                ELSE {cleaned} END)"""


CHECK_GENE_SYMBOLS_SQL = f"""
WITH g AS (SELECT DISTINCT gen FROM variant_store),
c AS (SELECT gen, {CLEANED_GENE_SQL} AS cleaned FROM g),
h AS ({GENE_HITS_SUMMARY_SQL})
SELECT c.gen, c.cleaned, {checked_gene_sql('c.cleaned', 'h.mismatch')} AS checked
FROM c LEFT JOIN h ON h.query = c.cleaned
"""
