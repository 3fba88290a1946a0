"""Call ingestion stated in DuckDB SQL, as an independent statement of its results.

The tables are views named as the inputs (``call_rows``, ...).  Each constant
computes one result of ``cohortlens.plans.ingest`` or of a column rule; the
test suite runs both and compares them row for row.
"""

from __future__ import annotations

from cohortlens.schemas import CALL_FILE_COLUMNS

_TEXT_COLUMNS = [c for c in CALL_FILE_COLUMNS if c != "POS"]
_WHOLE = r"^\s*[+-]?[0-9]+\s*$"


def _q(name: str) -> str:
    return f'"{name}"'


def _whole_number(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '{_WHOLE}') THEN TRY_CAST({expr} AS INTEGER) END)"


def _genotype_sql(gt: str, ref: str, alt: str, filled: bool) -> str:
    alleles = f"(CASE WHEN contains({gt}, '/') THEN string_split({gt}, '/') ELSE string_split({gt}, '|') END)"
    a1, a2, n = f"{alleles}[1]", f"{alleles}[2]", f"len({alleles})"

    def other(a):
        return f"({a} <> {ref} AND {a} <> {alt} AND {a} <> '.')"

    raw = f"""(CASE
        WHEN {n} < 2 THEN NULL
        WHEN {a1} = {ref} AND {a2} = {ref} THEN '0/0'
        WHEN ({a1} = {ref} AND {a2} = {alt}) OR ({a1} = {alt} AND {a2} = {ref}) THEN '0/1'
        WHEN {a1} = {alt} AND {a2} = {alt} THEN '1/1'
        WHEN ({a1} = {alt} AND {a2} = '.') OR ({a1} = '.' AND {a2} = {alt}) THEN './1'
        WHEN ({a1} = {alt} AND {other(a2)}) OR ({other(a1)} AND {a2} = {alt}) OR ({other(a1)} AND {other(a2)}) THEN './.'
        END)"""
    if not filled:
        return raw
    return f"""coalesce({raw},
        CASE WHEN {n} >= 2 AND (({a1} = {ref} AND {a2} = '.') OR ({a1} = '.' AND {a2} = {ref})) THEN './0' END,
        './.')"""


def genotype_code_sql(gt="GT", ref="REF", alt="ALT") -> str:
    return _genotype_sql(gt, ref, alt, filled=False)


def genotype_filled_sql(gt="GT", ref="REF", alt="ALT") -> str:
    return _genotype_sql(gt, ref, alt, filled=True)


def clinvar_id_sql(col: str = "ID") -> str:
    stripped = f"regexp_replace(regexp_replace({col}, ';-', '', 'g'), 'rs.+;', '')"
    return f"(CASE WHEN contains({col}, '.') THEN NULL WHEN regexp_matches({stripped}, 'rs.+') THEN NULL ELSE {stripped} END)"


_SEGMENTS = r"string_split_regex(path, '[/\\]')"

PATIENT_SQL = (
    f"replace(replace(regexp_replace({_SEGMENTS}[-1], '_VariantsToTable_final\\.txt$', ''), "
    "'_degvcf_intervar', ''), '_Step9', '')"
)
RUN_SQL = f"{_SEGMENTS}[-3]"
DESIGN_SQL = r"TRY_CAST(NULLIF(regexp_extract(path, '(^|[/\\])design_([0-9]+)([/\\]|$)', 2), '') AS INTEGER)"

NORMALIZED_CALLS_SQL = (
    "SELECT path, line_no, "
    + ", ".join(
        "POS" if c == "POS" else f"NULLIF({_q(c)}, 'NA') AS {_q(c)}" for c in CALL_FILE_COLUMNS
    )
    + " FROM call_rows"
)

_KEY = ", ".join(_q(c) for c in ["CHROM", "POS", "ID", "REF", "ALT", "FILTER", "AD", "AO", "DP", "GQ", "GT",
                                 "NR", "NV", "PL", "RO"])
_FILE_COLS = ", ".join(_q(c) for c in CALL_FILE_COLUMNS)



def concatenated_sql(tagged_sql: str) -> str:
    """Stage one over rows already tagged with patient, run and design (``NA`` already null)."""
    return f"""
WITH tagged AS ({tagged_sql}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path, {_KEY} ORDER BY line_no) AS rn FROM tagged
)
SELECT path, line_no, id_genomica, id_corrida, id_diseno, {_FILE_COLS} FROM ranked WHERE rn = 1
"""


# Stage one: tagged rows, first line of each record per file.
CONCATENATED_CALLS_SQL = concatenated_sql(
    f"SELECT *, {PATIENT_SQL} AS id_genomica, {RUN_SQL} AS id_corrida, {DESIGN_SQL} AS id_diseno "
    f"FROM ({NORMALIZED_CALLS_SQL})"
)

_REF_TEXT = "coalesce(NR, RO, string_split(AD, ',')[1])"
_ALT_TEXT = "coalesce(NV, AO, string_split(AD, ',')[2])"

def clean_calls_sql(stage_one_sql: str) -> str:
    """Stage two over a stage-one statement."""
    return _CLEAN_TEMPLATE.replace("__STAGE_ONE__", stage_one_sql)


def quality_table_sql(stage_two_sql: str, also: str = "") -> str:
    """``calidades`` over a stage-two statement; ``also`` names further columns of it."""
    return _QUALITY_TEMPLATE.replace("__STAGE_TWO__", stage_two_sql).replace("__ALSO__", f", {also}" if also else "")


# Stage two: reconciled depths, usable calls, flags and ids.
_CLEAN_TEMPLATE = f"""
WITH s1 AS (__STAGE_ONE__),
d AS (
    SELECT *, {_whole_number(_REF_TEXT)} AS Ref_depth, {_whole_number(_ALT_TEXT)} AS Alt_depth FROM s1
),
d2 AS (
    SELECT *, CASE WHEN DP IS NOT NULL THEN {_whole_number('DP')}
                   WHEN Ref_depth IS NOT NULL OR Alt_depth IS NOT NULL THEN coalesce(Ref_depth, 0) + coalesce(Alt_depth, 0)
              END AS DP_total
    FROM d
)
SELECT path, line_no, id_genomica, id_corrida, id_diseno, replace(CHROM, 'chr', '') AS cromosoma, POS, ID, REF, ALT,
       FILTER, SNPEFF_GENE_ID, VARTYPE, CLNSIG, CLNHGVS, GT, Ref_depth, Alt_depth, DP_total AS DP,
       CASE WHEN list_contains(string_split("set", ','), 'DeepVariant') THEN 1 ELSE 0 END AS deepvariant,
       CASE WHEN list_contains(string_split("set", ','), 'FreeBayes') THEN 1 ELSE 0 END AS freebayes,
       CASE WHEN list_contains(string_split("set", ','), 'HaplotypeCaller') THEN 1 ELSE 0 END AS haplotypecaller,
       CASE WHEN list_contains(string_split("set", ','), 'Platypus') THEN 1 ELSE 0 END AS platypus,
       CASE WHEN list_contains(string_split("set", ','), 'SamTools') THEN 1 ELSE 0 END AS samtools,
       (CASE WHEN list_contains(string_split("set", ','), 'DeepVariant') THEN 1 ELSE 0 END
        + CASE WHEN list_contains(string_split("set", ','), 'FreeBayes') THEN 1 ELSE 0 END
        + CASE WHEN list_contains(string_split("set", ','), 'HaplotypeCaller') THEN 1 ELSE 0 END
        + CASE WHEN list_contains(string_split("set", ','), 'Platypus') THEN 1 ELSE 0 END
        + CASE WHEN list_contains(string_split("set", ','), 'SamTools') THEN 1 ELSE 0 END) AS cantidad,
       {clinvar_id_sql('ID')} AS id_clinvar
FROM d2
WHERE NOT (Ref_depth IS NOT DISTINCT FROM 0 AND Alt_depth IS NOT DISTINCT FROM 0)
  AND NOT coalesce(contains(ALT, ','), false)
  AND NOT coalesce(contains(NR, ','), false)
  AND NOT coalesce(contains(NV, ','), false)
  AND DP_total IS NOT NULL AND Ref_depth IS NOT NULL AND Alt_depth IS NOT NULL
  AND length(REF) <= 255 AND length(ALT) <= 255
"""
CLEAN_CALLS_SQL = clean_calls_sql(CONCATENATED_CALLS_SQL)

# calidades: one row per cleaned call.
_QUALITY_TEMPLATE = f"""
WITH s2 AS (__STAGE_TWO__)
SELECT id_genomica, id_corrida, id_diseno, 'hg38' AS ref_build, cromosoma, POS AS posicion, REF AS referencia,
       ALT AS alternativo, {genotype_filled_sql()} AS GT, Ref_depth AS reads_ref, Alt_depth AS reads_alt, DP,
       replace(FILTER, ',', '-') AS filter, haplotypecaller, freebayes, samtools, platypus, deepvariant,
       CAST(NULL AS TIMESTAMP) AS created_at__ALSO__
FROM s2
"""
QUALITY_TABLE_SQL = quality_table_sql(CLEAN_CALLS_SQL)

# variantes: first call of each variant key.
VARIANT_TABLE_SQL = f"""
WITH s2 AS ({CLEAN_CALLS_SQL}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY cromosoma, POS, REF, ALT ORDER BY path, line_no) AS rn FROM s2
)
SELECT 'hg38' AS ref_build, cromosoma, POS AS posicion, REF AS referencia, ALT AS alternativo,
       VARTYPE AS tipo, SNPEFF_GENE_ID AS gen, coalesce(id_clinvar, '0') AS id_clinvar,
       CAST(NULL AS TIMESTAMP) AS created_at
FROM r WHERE rn = 1
"""

# clinvar: records named by the calls, release 2024-04-04, with the placeholders.
CLINVAR_TABLE_SQL = f"""
WITH s2 AS ({CLEAN_CALLS_SQL}),
named AS (
    SELECT id_clinvar,
           CASE WHEN id_clinvar = '-' THEN 'Dummy' ELSE replace(CLNSIG, ',', '|') END AS CLNSIG,
           CASE WHEN id_clinvar = '-' THEN 'Dummy' ELSE CLNHGVS END AS CLNHGVS
    FROM s2 WHERE id_clinvar IS NOT NULL
    UNION
    SELECT '0', 'Dummy', 'Dummy'
)
SELECT id_clinvar, CLNSIG, CLNHGVS, DATE '2024-04-04' AS clinvar_date, CAST(NULL AS TIMESTAMP) AS last_update
FROM named
"""

QUALITY_CALLS_SQL = f"""
SELECT * FROM ({QUALITY_TABLE_SQL}) q
WHERE DP >= 50 AND reads_alt >= 25 AND lower(filter) = 'pass'
"""

EXTRACT_CLINVAR_IDS_SQL = f"""
SELECT ID, {clinvar_id_sql('ID')} AS id_clinvar
FROM (SELECT DISTINCT NULLIF(ID, 'NA') AS ID FROM call_rows) WHERE ID IS NOT NULL
"""

ENCODE_GENOTYPES_SQL = f"""
SELECT GT, REF, ALT, {genotype_code_sql()} AS raw_code, {genotype_filled_sql()} AS code
FROM (SELECT DISTINCT NULLIF(GT, 'NA') AS GT, NULLIF(REF, 'NA') AS REF, NULLIF(ALT, 'NA') AS ALT FROM call_rows)
WHERE GT IS NOT NULL
"""

HARMONIZE_DEPTHS_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM ({NORMALIZED_CALLS_SQL})),
d AS (SELECT path, line_no, DP, {_whole_number(_REF_TEXT)} AS Ref_depth, {_whole_number(_ALT_TEXT)} AS Alt_depth FROM src)
SELECT path, line_no, Ref_depth, Alt_depth,
       CASE WHEN DP IS NOT NULL THEN {_whole_number('DP')}
            WHEN Ref_depth IS NOT NULL OR Alt_depth IS NOT NULL THEN coalesce(Ref_depth, 0) + coalesce(Alt_depth, 0)
       END AS DP_total
FROM d
"""

CALLER_FLAGS_SQL = """
SELECT "set",
       CASE WHEN list_contains(string_split("set", ','), 'DeepVariant') THEN 1 ELSE 0 END AS deepvariant,
       CASE WHEN list_contains(string_split("set", ','), 'FreeBayes') THEN 1 ELSE 0 END AS freebayes,
       CASE WHEN list_contains(string_split("set", ','), 'HaplotypeCaller') THEN 1 ELSE 0 END AS haplotypecaller,
       CASE WHEN list_contains(string_split("set", ','), 'Platypus') THEN 1 ELSE 0 END AS platypus,
       CASE WHEN list_contains(string_split("set", ','), 'SamTools') THEN 1 ELSE 0 END AS samtools,
       CASE WHEN list_contains(string_split("set", ','), 'DeepVariant') THEN 1 ELSE 0 END
       + CASE WHEN list_contains(string_split("set", ','), 'FreeBayes') THEN 1 ELSE 0 END
       + CASE WHEN list_contains(string_split("set", ','), 'HaplotypeCaller') THEN 1 ELSE 0 END
       + CASE WHEN list_contains(string_split("set", ','), 'Platypus') THEN 1 ELSE 0 END
       + CASE WHEN list_contains(string_split("set", ','), 'SamTools') THEN 1 ELSE 0 END AS cantidad
FROM (SELECT DISTINCT NULLIF("set", 'NA') AS "set" FROM call_rows)
"""

SAMPLE_AND_RUN_SQL = f"""
SELECT path, {PATIENT_SQL} AS id_genomica, {RUN_SQL} AS id_corrida, {DESIGN_SQL} AS id_diseno
FROM (SELECT DISTINCT path FROM call_rows)
"""

_ALT_ITEMS = "string_split(ALT, ',')"


def _item(column: str, place: str) -> str:
    return f"string_split({column}, ',')[{place}]"


def _shared(side: str, a: str, b: str) -> str:
    return f"len(list_filter(range(1, least(length({a}), length({b}))), lambda n: {side}({a}, n) = {side}({b}, n)))"


# calidades with a row for each alternate allele of a site.
SPLIT_QUALITY_TABLE_SQL = quality_table_sql(clean_calls_sql(f"""
WITH s AS ({CONCATENATED_CALLS_SQL}),
k AS (SELECT *, unnest(range(1, len({_ALT_ITEMS}) + 1)) AS k FROM s WHERE contains(ALT, ',')),
i AS (SELECT *, {_ALT_ITEMS}[k] AS item FROM k WHERE list_position({_ALT_ITEMS}, {_ALT_ITEMS}[k]) = k),
e AS (SELECT *, {_shared("right", "REF", "item")} AS e FROM i WHERE item NOT IN ('', '.', '*') AND item IS DISTINCT FROM REF),
r AS (SELECT *, left(REF, length(REF) - e) AS r, left(item, length(item) - e) AS a FROM e),
b AS (SELECT *, {_shared("left", "r", "a")} AS b FROM r)
SELECT * EXCLUDE (k, item, e, r, a, b) REPLACE (
    POS + b AS POS, substr(r, b + 1) AS REF, substr(a, b + 1) AS ALT,
    {_item("NR", "k")} AS NR, {_item("NV", "k")} AS NV, {_item("AO", "k")} AS AO,
    {_item("AD", "1")} || coalesce(',' || {_item("AD", "k + 1")}, '') AS AD,
    array_to_string(list_transform(CASE WHEN contains(GT, '/') THEN string_split(GT, '/') ELSE string_split(GT, '|') END,
        lambda g: CASE WHEN g = REF THEN substr(r, b + 1) WHEN g = item THEN substr(a, b + 1) ELSE '.' END), '/') AS GT)
FROM b UNION ALL SELECT * FROM s WHERE NOT coalesce(contains(ALT, ','), false)"""))
