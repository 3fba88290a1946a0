"""Virtual panels and the shortlist of rare variants stated in DuckDB SQL over the input tables."""

from __future__ import annotations

from cohortlens.plans.ingest_sql import QUALITY_TABLE_SQL, clean_calls_sql, concatenated_sql, quality_table_sql
from cohortlens.plans.vcf_sql import VCF_CALL_TABLE_SQL, VCF_TAGGED_SQL

VIRTUAL_PANEL_CALLS_SQL = f"""
WITH designs AS (SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS id_diseno, path AS bed FROM panel_manifest)
SELECT d.id_diseno, v.* FROM designs d CROSS JOIN ({VCF_CALL_TABLE_SQL}) v
WHERE EXISTS (SELECT 1 FROM panel_regions r WHERE r.path = d.bed AND replace(r.chrom, 'chr', '') = replace(v.CHROM, 'chr', '')
              AND v.POS <= r."end" AND v.POS + length(v.REF) - 1 >= r.start + 1)
"""

_KEY = "ref_build, cromosoma, posicion, referencia, alternativo"
_GOOD = "DP >= 50 AND reads_alt >= 25 AND lower(filter) = 'pass'"
_CALLS = quality_table_sql(clean_calls_sql(concatenated_sql(VCF_TAGGED_SQL)), also="path, line_no, SNPEFF_GENE_ID, CLNSIG")

RARE_VARIANT_SHORTLIST_SQL = f"""
WITH calls AS ({_CALLS}),
new AS (
    SELECT id_genomica, {_KEY}, nullif(first(SNPEFF_GENE_ID ORDER BY path, line_no), '') AS gen,
           nullif(first(CLNSIG ORDER BY path, line_no), '') AS CLNSIG, bool_or(GT = '1/1') AS homozygous
    FROM calls WHERE {_GOOD} AND contains(GT, '1') GROUP BY id_genomica, {_KEY}
),
hospital AS ({QUALITY_TABLE_SQL}), good AS (SELECT * FROM hospital WHERE {_GOOD}),
counted AS (
    SELECT n.*, (SELECT count(DISTINCT g.id_genomica) FROM good g WHERE g.id_genomica <> n.id_genomica AND g.cromosoma = n.cromosoma
                 AND g.posicion = n.posicion AND g.referencia = n.referencia AND g.alternativo = n.alternativo) AS cantidad_pacientes,
           (SELECT count(DISTINCT h.id_genomica) FROM hospital h WHERE h.id_genomica <> n.id_genomica) AS otros_pacientes
    FROM new n
)
SELECT *, CASE WHEN gen IS NOT NULL THEN count(*) OVER (PARTITION BY id_genomica, gen) END AS same_gene FROM counted
WHERE (cantidad_pacientes = 0 OR cantidad_pacientes * 100 < otros_pacientes)
  AND coalesce(CLNSIG, '') NOT IN ('Benign', 'Likely_benign', 'Benign/Likely_benign')
"""
