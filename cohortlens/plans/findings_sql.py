"""Findings, yearly and covered frequency, resubmission and type checks stated in DuckDB SQL over the input tables as views."""

from __future__ import annotations

from cohortlens.plans.cohort_sql import _QUALITY, _VK, _WAREHOUSE
from cohortlens.plans.ingest_sql import _ALT_TEXT, _REF_TEXT, CLINVAR_TABLE_SQL, CONCATENATED_CALLS_SQL, QUALITY_CALLS_SQL, VARIANT_TABLE_SQL, _whole_number
from cohortlens.plans.submission_sql import SUBMISSION_CANDIDATES_SQL, SUBMITTER_REPORTS_SQL
from cohortlens.plans.upkeep_sql import LOAD_PATIENTS_SQL, UPSERT_CLINVAR_SQL, UPSERT_VARIANTS_SQL

PATHOGENIC_FINDINGS_SQL = f"""
WITH q AS ({QUALITY_CALLS_SQL}), v AS ({VARIANT_TABLE_SQL}), c AS ({CLINVAR_TABLE_SQL}), p AS ({LOAD_PATIENTS_SQL}),
f AS (SELECT id_genomica, {_VK}, bool_or(GT = '1/1') AS homozygous FROM q WHERE contains(GT, '1') GROUP BY ALL),
n AS (SELECT {_VK}, count(*) AS cantidad_pacientes FROM f GROUP BY ALL),
s AS (SELECT DISTINCT id_clinvar, CLNSIG FROM c
      WHERE list_has_any(string_split(CLNSIG, '|'), ['Pathogenic', 'Likely_pathogenic', 'Pathogenic/Likely_pathogenic']))
SELECT id_genomica, {_VK}, gen, id_clinvar, CLNSIG, homozygous, cantidad_pacientes, dx_presuntivo, historia_clinica
FROM f JOIN n USING ({_VK}) JOIN v USING ({_VK}) JOIN s USING (id_clinvar) LEFT JOIN p USING (id_genomica)
"""

RECLASSIFIED_FINDINGS_SQL = f"""
WITH q AS ({QUALITY_CALLS_SQL}), v AS ({UPSERT_VARIANTS_SQL}), m AS ({UPSERT_CLINVAR_SQL}), p AS ({LOAD_PATIENTS_SQL}),
r AS (SELECT s.id_clinvar, s.CLNSIG AS CLNSIG_old, m.CLNSIG AS CLNSIG_new, m.clinvar_date
      FROM clinvar_store s JOIN m ON m.id_clinvar = s.id_clinvar WHERE s.CLNSIG IS DISTINCT FROM m.CLNSIG)
SELECT id_genomica, {_VK}, gen, id_clinvar, CLNSIG_old, CLNSIG_new, clinvar_date, historia_clinica
FROM (SELECT DISTINCT id_genomica, {_VK} FROM q) JOIN v USING ({_VK}) JOIN r USING (id_clinvar) LEFT JOIN p USING (id_genomica)
"""

COHORT_FREQUENCY_TREND_SQL = f"""
WITH {_WAREHOUSE},
years AS (SELECT id_corrida, id_diseno, CASE WHEN bool_and(fecha IS NOT NULL) THEN year(min(fecha)) END AS y FROM runs GROUP BY ALL),
yc AS (SELECT c.*, coalesce(y, -1) AS y FROM ccalls c JOIN years USING (id_corrida, id_diseno)),
d AS (SELECT c_empresa, c_anio, c_laboratorio, y, count(DISTINCT id_genomica) AS d FROM yc
      WHERE id_genomica IN (SELECT id_genomica FROM patients) GROUP BY ALL),
n AS (SELECT c_empresa, c_anio, c_laboratorio, y, {_VK}, count(DISTINCT id_genomica) AS n FROM yc WHERE {_QUALITY} GROUP BY ALL),
k AS (SELECT DISTINCT c_empresa, c_anio, c_laboratorio, {_VK} FROM n)
SELECT c_empresa AS empresa, c_anio AS anio, c_laboratorio AS laboratorio, nullif(y, -1) AS anio_corrida, {_VK},
       coalesce(n, 0) AS cantidad_pacientes, d AS pacientes_cohorte, ((20000 * coalesce(n, 0) + d) // (2 * d) + 50) // 100 AS frecuencia
FROM k JOIN d USING (c_empresa, c_anio, c_laboratorio) LEFT JOIN n USING (c_empresa, c_anio, c_laboratorio, y, {_VK})
"""

COVERED_FREQUENCY_SQL = f"""
WITH {_WAREHOUSE},
designs AS (SELECT row_number() OVER (ORDER BY line_no) AS id_diseno, path FROM panel_manifest),
dc AS (SELECT * FROM calidades q WHERE (id_corrida, id_diseno) IN (SELECT (id_corrida, id_diseno) FROM runs JOIN designs USING (id_diseno))),
sites AS (SELECT DISTINCT cromosoma, posicion FROM dc WHERE {_QUALITY}),
cover AS (SELECT DISTINCT s.cromosoma, s.posicion, g.id_diseno FROM sites s
          JOIN panel_regions r ON replace(r.chrom, 'chr', '') = s.cromosoma AND r.start < s.posicion AND s.posicion <= r."end"
          JOIN designs g ON g.path = r.path),
n AS (SELECT {_VK}, count(DISTINCT id_genomica) AS n FROM dc JOIN cover USING (cromosoma, posicion, id_diseno) WHERE {_QUALITY} GROUP BY ALL),
had AS (SELECT DISTINCT id_genomica, id_diseno FROM dc WHERE id_genomica IN (SELECT id_genomica FROM patients)),
sets AS (SELECT cromosoma, posicion, list(id_diseno ORDER BY id_diseno) AS s FROM cover GROUP BY ALL),
d AS (SELECT s, count(DISTINCT id_genomica) AS d FROM (SELECT DISTINCT s FROM sets) JOIN had ON list_contains(s, id_diseno) GROUP BY ALL)
SELECT {_VK}, n AS cantidad_pacientes, d AS pacientes_cubiertos, ((20000 * n + d) // (2 * d) + 50) // 100 AS frecuencia
FROM n JOIN sets USING (cromosoma, posicion) JOIN d USING (s)
"""

RESUBMISSION_PLAN_SQL = f"""
WITH c AS (SELECT * FROM ({SUBMISSION_CANDIDATES_SQL}) WHERE accepted),
r AS (SELECT *, row_number() OVER (PARTITION BY SCV ORDER BY report_date DESC NULLS LAST, path DESC, line_no DESC) AS rn
      FROM ({SUBMITTER_REPORTS_SQL}) WHERE SCV IS NOT NULL),
p AS (SELECT * FROM r WHERE rn = 1 AND Status IS DISTINCT FROM 'delete')
SELECT coalesce(c.HGVS, p.Your_variant_description_HGVS) AS HGVS, p.SCV AS ClinVarAccession,
       CASE WHEN c.ref_build IS NULL THEN 'review' WHEN p.SCV IS NULL THEN 'novel' ELSE 'update' END AS action,
       p.classification AS published, c.cantidad_pacientes, c.frecuencia
FROM c FULL OUTER JOIN p ON c.HGVS = p.Your_variant_description_HGVS
"""

_CALL_TEXTS = {"reads_ref": _REF_TEXT, "reads_alt": _ALT_TEXT, "DP": "DP"}

WAREHOUSE_TYPE_VIOLATIONS_SQL = (
    f"WITH s1 AS ({CONCATENATED_CALLS_SQL}),\n"
    "day AS (SELECT path, trim(regexp_extract(arg_max(line, line_no), 'Date:(.*)', 1)) AS t FROM report_lines\n"
    "        WHERE line LIKE '#%' AND contains(line, 'Date:') GROUP BY path)\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'calidades' AS table_name, '{name}' AS column_name, 'type' AS rule, {text} AS value, count(*) AS rows FROM s1 "
        f"WHERE {text} IS NOT NULL AND {_whole_number(text)} IS NULL GROUP BY ALL" for name, text in _CALL_TEXTS.items())
    + "\nUNION ALL\nSELECT 'clinvar', 'clinvar_date', 'type', t, count(*) FROM day\n"
    "WHERE NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(t AS DATE) IS NULL GROUP BY ALL"
)

# Exact numbers of carriers; the job gives estimates of them.
CARRIER_GROWTH_SQL = f"""
WITH {_WAREHOUSE},
years AS (SELECT id_corrida, id_diseno, CASE WHEN bool_and(fecha IS NOT NULL) THEN year(min(fecha)) END AS y FROM runs GROUP BY ALL),
q AS (SELECT DISTINCT coalesce(y, -1) AS y, {_VK}, id_genomica FROM calidades JOIN years USING (id_corrida, id_diseno) WHERE {_QUALITY})
SELECT nullif(t.y, -1) AS anio_corrida, {_VK}, count(DISTINCT id_genomica) AS carriers
FROM (SELECT DISTINCT y FROM q) t JOIN q ON q.y <= t.y GROUP BY ALL
"""

# Carriers and registered patients of every cohort and variant, without the bounds of the share.
REGISTERED_CARRIERS_SQL = f"""
WITH {_WAREHOUSE},
r AS (SELECT * FROM ccalls WHERE id_genomica IN (SELECT id_genomica FROM patients)),
d AS (SELECT c_empresa, c_anio, c_laboratorio, count(DISTINCT id_genomica) AS d FROM r GROUP BY ALL)
SELECT c_empresa AS empresa, c_anio AS anio, c_laboratorio AS laboratorio, {_VK}, count(DISTINCT id_genomica) AS portadores, any_value(d) AS pacientes_cohorte
FROM r JOIN d USING (c_empresa, c_anio, c_laboratorio) WHERE {_QUALITY} GROUP BY ALL
"""
