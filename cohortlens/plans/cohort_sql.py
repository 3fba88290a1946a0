"""Cohort frequency stated in DuckDB SQL over the input tables as views.

The warehouse tables are built inline from the inputs with the statements of
``ingest_sql`` and ``panels_sql``; ``paciente`` is ``patients`` and ``corrida``
is ``runs``.
"""

from __future__ import annotations

from cohortlens.plans.ingest_sql import CLINVAR_TABLE_SQL, QUALITY_TABLE_SQL, VARIANT_TABLE_SQL
from cohortlens.plans.panels_sql import DISENO_SQL

_VK = "ref_build, cromosoma, posicion, referencia, alternativo"
_QUALITY = "DP >= 50 AND reads_alt >= 25 AND lower(filter) = 'pass'"

_WAREHOUSE = f"""
calidades AS ({QUALITY_TABLE_SQL}),
variantes AS ({VARIANT_TABLE_SQL}),
clinvar AS ({CLINVAR_TABLE_SQL}),
diseno AS ({DISENO_SQL}),
cohorts AS (
    SELECT id_diseno, lower(empresa) AS empresa, anio, lower(laboratorio) AS laboratorio FROM diseno
    WHERE empresa IS NOT NULL AND anio IS NOT NULL AND laboratorio IS NOT NULL
),
cruns AS (
    SELECT DISTINCT r.id_corrida, r.id_diseno, c.empresa, c.anio, c.laboratorio
    FROM runs r JOIN cohorts c ON c.id_diseno = r.id_diseno
),
ccalls AS (
    SELECT q.*, r.empresa AS c_empresa, r.anio AS c_anio, r.laboratorio AS c_laboratorio
    FROM calidades q JOIN cruns r ON r.id_corrida = q.id_corrida AND r.id_diseno = q.id_diseno
)
"""

_ONE_COHORT = "c_empresa = 'helicap' AND c_anio = 2023 AND c_laboratorio = 'todos'"

COHORT_FREQUENCY_ALL_SQL = f"""
WITH {_WAREHOUSE},
d AS (
    SELECT c_empresa, c_anio, c_laboratorio, count(DISTINCT id_genomica) AS d FROM ccalls
    WHERE id_genomica IN (SELECT id_genomica FROM patients) GROUP BY ALL
),
n AS (
    SELECT c_empresa, c_anio, c_laboratorio, {_VK}, count(DISTINCT id_genomica) AS n FROM ccalls
    WHERE {_QUALITY} GROUP BY ALL
),
f AS (
    SELECT n.*, ((20000 * n.n + d.d) // (2 * d.d) + 50) // 100 AS frecuencia
    FROM n JOIN d USING (c_empresa, c_anio, c_laboratorio)
)
SELECT f.c_empresa AS empresa, f.c_anio AS anio, f.c_laboratorio AS laboratorio,
       f.ref_build, f.cromosoma, f.posicion, f.referencia, f.alternativo, v.tipo, v.gen, v.id_clinvar, cl.CLNHGVS,
       f.n AS cantidad_pacientes, f.frecuencia, cl.CLNSIG
FROM f JOIN variantes v USING ({_VK}) JOIN clinvar cl ON cl.id_clinvar = v.id_clinvar
WHERE f.frecuencia >= 20
"""

POPULATION_FREQUENCY_SQL = f"""
SELECT ref_build, cromosoma, posicion, referencia, alternativo, tipo, gen, id_clinvar, CLNHGVS,
       cantidad_pacientes, frecuencia, CLNSIG
FROM ({COHORT_FREQUENCY_ALL_SQL}) WHERE empresa = 'helicap' AND anio = 2023 AND laboratorio = 'todos'
"""

COHORT_SIZES_SQL = f"""
WITH {_WAREHOUSE},
cs AS (SELECT empresa, anio, laboratorio, count(*) AS designs FROM cohorts GROUP BY ALL),
st AS (
    SELECT c_empresa AS empresa, c_anio AS anio, c_laboratorio AS laboratorio,
           count(DISTINCT CASE WHEN id_genomica IN (SELECT id_genomica FROM patients) THEN id_genomica END) AS patients,
           count(*) AS calls
    FROM ccalls GROUP BY ALL
)
SELECT cs.empresa, cs.anio, cs.laboratorio, cs.designs, coalesce(st.patients, 0) AS patients,
       coalesce(st.calls, 0) AS calls
FROM cs LEFT JOIN st USING (empresa, anio, laboratorio)
"""

COHORT_CALLS_SQL = f"""
WITH {_WAREHOUSE}
SELECT id_genomica, id_corrida, id_diseno, ref_build, cromosoma, posicion, referencia, alternativo, GT, reads_ref,
       reads_alt, DP, filter, haplotypecaller, freebayes, samtools, platypus, deepvariant, created_at
FROM ccalls WHERE {_ONE_COHORT}
"""

CARRIER_COUNTS_SQL = f"""
WITH {_WAREHOUSE}
SELECT {_VK}, count(DISTINCT id_genomica) AS cantidad_pacientes FROM ccalls
WHERE {_ONE_COHORT} AND {_QUALITY} GROUP BY ALL
"""

ANNOTATED_CARRIERS_SQL = f"""
WITH {_WAREHOUSE},
n AS (SELECT id_diseno, {_VK}, count(DISTINCT id_genomica) AS n FROM calidades WHERE {_QUALITY} GROUP BY ALL)
SELECT n.id_diseno, n.ref_build, n.cromosoma, n.posicion, n.referencia, n.alternativo, v.tipo, v.gen, v.id_clinvar,
       cl.CLNSIG, cl.CLNHGVS, n.n AS cantidad_pacientes
FROM n JOIN variantes v USING ({_VK}) JOIN clinvar cl ON cl.id_clinvar = v.id_clinvar
"""

_CALLER_SUM = "haplotypecaller + freebayes + samtools + platypus + deepvariant"

DESIGN_CALLER_CONCORDANCE_SQL = f"""
WITH calidades AS ({QUALITY_TABLE_SQL})
SELECT id_diseno, {_CALLER_SUM} AS callers, count(*) AS calls,
       count(*) FILTER (WHERE {_QUALITY}) AS quality_calls
FROM calidades GROUP BY id_diseno, {_CALLER_SUM}
"""

RUN_QUALITY_SUMMARY_SQL = f"""
WITH calidades AS ({QUALITY_TABLE_SQL})
SELECT id_corrida, id_diseno, id_genomica, count(*) AS calls, count(*) FILTER (WHERE {_QUALITY}) AS quality_calls,
       round(count(*) FILTER (WHERE {_QUALITY}) / count(*), 4) AS quality_share
FROM calidades GROUP BY ALL
"""

VARIANT_RUN_RECURRENCE_SQL = f"""
WITH calidades AS ({QUALITY_TABLE_SQL}),
good AS (SELECT * FROM calidades WHERE {_QUALITY}),
batch_size AS (
    SELECT id_corrida, id_diseno, count(DISTINCT id_genomica) AS batch_patients FROM calidades GROUP BY ALL
),
per_batch AS (SELECT {_VK}, id_corrida, id_diseno, count(DISTINCT id_genomica) AS n FROM good GROUP BY ALL),
shares AS (
    SELECT {_VK}, max(round(n / batch_patients, 4)) AS max_run_share
    FROM per_batch JOIN batch_size USING (id_corrida, id_diseno) GROUP BY ALL
),
counts AS (
    SELECT {_VK}, count(DISTINCT id_corrida) AS runs, count(DISTINCT id_diseno) AS designs,
           count(DISTINCT id_genomica) AS carriers
    FROM good GROUP BY ALL
)
SELECT {_VK}, runs, designs, carriers, max_run_share FROM counts JOIN shares USING ({_VK})
"""

COHORT_FREQUENCY_LEVELS_SQL = f"""
WITH calidades AS ({QUALITY_TABLE_SQL}), diseno AS ({DISENO_SQL}),
own AS (SELECT id_diseno, lower(empresa) AS e, anio AS a, lower(laboratorio) AS l FROM diseno),
levels AS (
    SELECT DISTINCT id_diseno, CASE WHEN m & 1 = 0 THEN e END AS e, CASE WHEN m & 2 = 0 THEN a END AS a, CASE WHEN m & 4 = 0 THEN l END AS l
    FROM own, range(8) AS masks(m)
),
lcalls AS (
    SELECT q.*, coalesce(e, '-') AS e, coalesce(a, -1) AS a, coalesce(l, '-') AS l
    FROM calidades q JOIN (SELECT DISTINCT id_corrida, id_diseno FROM runs) USING (id_corrida, id_diseno) JOIN levels USING (id_diseno)
),
d AS (SELECT e, a, l, count(DISTINCT id_genomica) AS d FROM lcalls WHERE id_genomica IN (SELECT id_genomica FROM patients) GROUP BY ALL),
n AS (SELECT e, a, l, {_VK}, count(DISTINCT id_genomica) AS n FROM lcalls WHERE {_QUALITY} GROUP BY ALL)
SELECT nullif(e, '-') AS empresa, nullif(a, -1) AS anio, nullif(l, '-') AS laboratorio, {_VK}, n AS cantidad_pacientes,
       coalesce(d, 0) AS pacientes_cohorte, ((20000 * n + d) // (2 * d) + 50) // 100 AS frecuencia
FROM n LEFT JOIN d USING (e, a, l)
"""

FREQUENCY_VCF_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce(list_position(['1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22',
           'X','Y','M'], cromosoma), 26), cromosoma, posicion, referencia, alternativo) AS record_no,
       concat_ws(chr(9), 'chr' || cromosoma, posicion, '.', referencia, alternativo, '.', '.',
                 'PATIENTS=' || cantidad_pacientes || ';TOTAL=' || pacientes_cohorte || ';PCT=' || coalesce(frecuencia::BIGINT::VARCHAR, '.')) AS line
FROM ({COHORT_FREQUENCY_LEVELS_SQL}) WHERE empresa IS NULL AND anio IS NULL AND laboratorio IS NULL
"""
