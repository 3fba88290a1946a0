"""Loading, upserts and rule checks stated in DuckDB SQL over the input tables as views."""

from __future__ import annotations

from cohortlens.plans.ingest_sql import (
    CLEAN_CALLS_SQL, CLINVAR_TABLE_SQL, QUALITY_TABLE_SQL, VARIANT_TABLE_SQL, genotype_filled_sql,
)
from cohortlens.plans.panels_sql import DISENO_SQL
from cohortlens.plans.submission_sql import REPORT_ACCESSIONS_SQL, REPORT_CLINVAR_SQL, REPORT_VARIANT_IDS_SQL
from cohortlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS, columns, not_null_columns

LOAD_TIME_SQL = "TIMESTAMP '2024-05-01 00:00:00'"
_VK = ["ref_build", "cromosoma", "posicion", "referencia", "alternativo"]
_VK_TEXT = ", ".join(_VK)

LOAD_PATIENTS_SQL = f"""
WITH ok AS (
    SELECT * FROM patients
    WHERE id_genomica IS NOT NULL AND length(id_genomica) <= 50 AND coalesce(length(sexo) <= 1, true)
      AND coalesce(length(dx_presuntivo) <= 255, true) AND coalesce(length(historia_clinica) <= 25, true)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id_genomica ORDER BY sexo ASC NULLS FIRST,
                                 dx_presuntivo ASC NULLS FIRST, historia_clinica ASC NULLS FIRST) AS rn FROM ok
)
SELECT id_genomica, sexo, dx_presuntivo, historia_clinica, {LOAD_TIME_SQL} AS created_at FROM r WHERE rn = 1
"""

LOAD_RUNS_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY id_corrida, id_diseno ORDER BY fecha ASC NULLS FIRST) AS rn
    FROM runs WHERE length(id_corrida) <= 30 AND id_diseno IS NOT NULL
)
SELECT id_corrida, id_diseno, fecha, {LOAD_TIME_SQL} AS created_at FROM r WHERE rn = 1
"""

DEDUP_QUALITY_ROWS_SQL = f"""
WITH s2 AS ({CLEAN_CALLS_SQL}),
q AS (
    SELECT id_genomica, id_corrida, id_diseno, 'hg38' AS ref_build, cromosoma, POS AS posicion, REF AS referencia,
           ALT AS alternativo, {genotype_filled_sql()} AS GT, Ref_depth AS reads_ref, Alt_depth AS reads_alt, DP,
           replace(FILTER, ',', '-') AS filter, haplotypecaller, freebayes, samtools, platypus, deepvariant,
           CAST(NULL AS TIMESTAMP) AS created_at, path, line_no
    FROM s2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY id_genomica, id_corrida, id_diseno, {_VK_TEXT}
                                 ORDER BY path, line_no) AS rn FROM q
)
SELECT {", ".join(columns("calidades"))} FROM r WHERE rn = 1
"""

UPSERT_VARIANTS_SQL = f"""
WITH batch AS ({VARIANT_TABLE_SQL})
SELECT {", ".join(columns("variantes"))} FROM variant_store
UNION ALL
SELECT {", ".join(c for c in columns("variantes") if c != "created_at")}, {LOAD_TIME_SQL} AS created_at
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM variant_store s WHERE {" AND ".join(f"s.{k} = b.{k}" for k in _VK)})
"""


def _upsert_newer_sql(batch_sql: str, order: str) -> str:
    take = "(b.id_clinvar IS NOT NULL AND (s.id_clinvar IS NULL OR coalesce(b.clinvar_date >= s.clinvar_date, false)))"
    cols = [f"CASE WHEN {take} THEN b.{c} ELSE s.{c} END AS {c}" for c in ("id_clinvar", "CLNSIG", "CLNHGVS",
                                                                         "clinvar_date")]
    cols.append(f"CASE WHEN {take} THEN {LOAD_TIME_SQL} ELSE s.last_update END AS last_update")
    return f"""
WITH batch AS ({batch_sql}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_clinvar ORDER BY {order}) AS rn FROM batch)
      WHERE rn = 1)
SELECT {", ".join(cols)} FROM clinvar_store s FULL OUTER JOIN b ON s.id_clinvar = b.id_clinvar
"""


UPSERT_CLINVAR_SQL = _upsert_newer_sql(CLINVAR_TABLE_SQL, "CLNSIG ASC NULLS FIRST, CLNHGVS ASC NULLS FIRST")

MERGE_REPORT_CLINVAR_SQL = _upsert_newer_sql(
    f"SELECT * FROM ({REPORT_CLINVAR_SQL}) WHERE id_clinvar IS NOT NULL AND CLNSIG IS NOT NULL AND CLNHGVS IS NOT NULL",
    "clinvar_date DESC NULLS LAST, CLNSIG ASC NULLS FIRST, CLNHGVS ASC NULLS FIRST",
)

APPLY_CLINVAR_IDS_SQL = f"""
WITH v AS ({UPSERT_VARIANTS_SQL}),
m AS (SELECT * FROM ({REPORT_VARIANT_IDS_SQL}) WHERE id_clinvar IS NOT NULL),
best AS (
    SELECT * FROM (
        SELECT {_VK_TEXT}, id_clinvar AS new_id, row_number() OVER (
            PARTITION BY {_VK_TEXT}
            ORDER BY (TRY_CAST(id_clinvar AS DECIMAL(38, 0)) IS NOT NULL) DESC,
                     TRY_CAST(id_clinvar AS DECIMAL(38, 0)) DESC NULLS LAST, id_clinvar DESC) AS rn
        FROM m)
    WHERE rn = 1
)
SELECT v.ref_build, v.cromosoma, v.posicion, v.referencia, v.alternativo, v.tipo, v.gen,
       coalesce(best.new_id, v.id_clinvar) AS id_clinvar, v.created_at
FROM v LEFT JOIN best USING ({_VK_TEXT})
"""

# The seven tables as built from the inputs.
_TABLES = {
    "calidades": QUALITY_TABLE_SQL,
    "variantes": VARIANT_TABLE_SQL,
    "clinvar": CLINVAR_TABLE_SQL,
    "diseno": DISENO_SQL,
    "paciente": "SELECT id_genomica, sexo, dx_presuntivo, historia_clinica, CAST(NULL AS TIMESTAMP) AS created_at "
                "FROM patients",
    "corrida": "SELECT id_corrida, id_diseno, fecha, CAST(NULL AS TIMESTAMP) AS created_at FROM runs",
    "reporte_clinvar": REPORT_ACCESSIONS_SQL,
}
_WITH_TABLES = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _TABLES.items())


def _column_checks(table: str) -> list[str]:
    parts = []
    for col, limit in TEXT_LIMITS[table].items():
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'length' AS rule, "
                     f"count(*) FILTER (WHERE length({col}) > {limit}) AS rows FROM {table}")
    for col in not_null_columns(table):
        parts.append(f"SELECT '{table}', '{col}', 'not_null', count(*) FILTER (WHERE {col} IS NULL) FROM {table}")
    return parts


WAREHOUSE_COLUMN_VIOLATIONS_SQL = (
    _WITH_TABLES + "\nSELECT * FROM (\n"
    + "\nUNION ALL\n".join(p for t in _TABLES for p in _column_checks(t)) + "\n) WHERE rows > 0"
)


def _key_check(table: str) -> str:
    pk = PRIMARY_KEYS[table]
    text = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in pk)
    return (f"SELECT '{table}' AS table_name, {text} AS key_text, count(*) AS rows FROM {table} "
            f"GROUP BY {', '.join(pk)} HAVING count(*) > 1")


WAREHOUSE_KEY_VIOLATIONS_SQL = _WITH_TABLES + "\n" + "\nUNION ALL\n".join(_key_check(t) for t in _TABLES)


def _orphan_check(child: str, parent: str, child_cols: list[str], parent_cols: list[str]) -> str:
    complete = " AND ".join(f"c.{k} IS NOT NULL" for k in child_cols)
    match = " AND ".join(f"p.{pk} = c.{ck}" for ck, pk in zip(child_cols, parent_cols))
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, '{','.join(child_cols)}' AS key_columns, "
            f"count(*) AS orphans FROM {child} c WHERE {complete} "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})")


WAREHOUSE_ORPHAN_ROWS_SQL = _WITH_TABLES + "\n" + "\nUNION ALL\n".join(_orphan_check(*fk) for fk in FOREIGN_KEYS)


def _suggestions(column: str, register: str) -> str:
    return f"""
SELECT '{column}' AS column_name, o.id AS orphan, r.id AS suggestion, levenshtein(o.id, r.id)::INTEGER AS distance,
       CASE WHEN r.id IS NOT NULL THEN r.id IN (SELECT {column} FROM q) END AS has_calls
FROM (SELECT DISTINCT {column} AS id FROM q WHERE {column} NOT IN (SELECT {column} FROM {register} WHERE {column} IS NOT NULL)) o
LEFT JOIN (SELECT DISTINCT {column} AS id FROM {register} WHERE {column} IS NOT NULL) r ON levenshtein(o.id, r.id) <= 2"""


ORPHAN_ID_SUGGESTIONS_SQL = f"""
WITH q AS ({QUALITY_TABLE_SQL}) {_suggestions("id_genomica", "patients")} UNION ALL {_suggestions("id_corrida", "runs")}
"""


def _load_parts(table: str) -> str:
    """What becomes of the rows of one table, over its parents' ``loaded_`` rows."""
    invalid = " OR ".join([f"coalesce(length({c}) > {n}, false)" for c, n in TEXT_LIMITS[table].items()]
                          + [f"{c} IS NULL" for c in not_null_columns(table)])
    orphan = " OR ".join([
        "(" + " AND ".join(f"c.{k} IS NOT NULL" for k in cols) + f" AND NOT EXISTS (SELECT 1 FROM loaded_{parent} p WHERE "
        + " AND ".join(f"p.{pk} = c.{k}" for k, pk in zip(cols, keys)) + "))"
        for child, parent, cols, keys in FOREIGN_KEYS if child == table]) or "false"
    pk = ", ".join(PRIMARY_KEYS[table])
    return (f"judged_{table} AS MATERIALIZED (SELECT *, CASE WHEN {invalid} THEN 'invalid' WHEN {orphan} THEN 'orphan' END AS reason FROM {table} c),\n"
            f"loaded_{table} AS MATERIALIZED (SELECT DISTINCT {pk} FROM judged_{table} WHERE reason IS NULL)")


_LOAD_ORDER = ("diseno", "paciente", "clinvar", "corrida", "variantes", "reporte_clinvar", "calidades")

LOAD_TABLES_SQL = _WITH_TABLES + ",\n" + ",\n".join(_load_parts(t) for t in _LOAD_ORDER) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE reason = 'invalid') AS invalid, "
    f"count(*) FILTER (WHERE reason = 'orphan') AS orphan, "
    f"count(*) FILTER (WHERE reason IS NULL) - (SELECT count(*) FROM loaded_{t}) AS repeated, "
    f"(SELECT count(*) FROM loaded_{t}) AS loaded FROM judged_{t}" for t in _LOAD_ORDER)
