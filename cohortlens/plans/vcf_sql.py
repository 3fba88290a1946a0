"""VCF flattening and VCF-to-calidades stated in DuckDB SQL over ``vcf_lines``."""

from __future__ import annotations

from cohortlens.plans.ingest_sql import clean_calls_sql, concatenated_sql, quality_table_sql
from cohortlens.schemas import CALL_FILE_COLUMNS, FORMAT_FIELDS, INFO_FIELDS


def _info(key: str) -> str:
    first = f"list_filter(items, lambda it: it = '{key}' OR starts_with(it, '{key}='))[1]"
    return f"(CASE WHEN starts_with({first}, '{key}=') THEN substr({first}, {len(key) + 2}) END)"


def _format(key: str) -> str:
    return f"NULLIF(vals[list_position(keys, '{key}')], '.')"


_GT_TEXT = _format("GT")
_ALLELES = "list_concat([f[4]], string_split(f[5], ','))"
_MAPPED = (f"list_transform(string_split_regex({_GT_TEXT}, '[/|]'), lambda x: CASE WHEN x = '.' THEN '.' "
           f"WHEN regexp_full_match(x, '[0-9]+') THEN {_ALLELES}[TRY_CAST(x AS INTEGER) + 1] END)")
_GT_BASES = (f"(CASE WHEN len(list_filter({_MAPPED}, lambda m: m IS NULL)) > 0 THEN NULL "
             f"WHEN contains({_GT_TEXT}, '|') THEN array_to_string({_MAPPED}, '|') "
             f"ELSE array_to_string({_MAPPED}, '/') END)")

_COLUMNS = {
    "CHROM": "f[1]", "POS": "TRY_CAST(f[2] AS INTEGER)", "ID": "f[3]", "REF": "f[4]", "ALT": "f[5]",
    "FILTER": "CASE WHEN f[7] = '.' THEN 'PASS' ELSE replace(f[7], ';', ',') END",
    **{k: _info(k) for k in INFO_FIELDS},
    **{k: _format(k) for k in FORMAT_FIELDS},
}
_COLUMNS["GT"] = _GT_BASES

VCF_CALL_TABLE_SQL = f"""
WITH hdr AS (SELECT path, string_split(line, chr(9))[10] AS sample FROM vcf_lines WHERE starts_with(line, '#CHROM')),
recs AS (
    SELECT path, line_no, f, string_split(f[8], ';') AS items, string_split(f[9], ':') AS keys,
           string_split(f[10], ':') AS vals
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS f FROM vcf_lines
          WHERE NOT starts_with(line, '#') AND line <> '')
)
SELECT recs.path, recs.line_no, hdr.sample, {", ".join(f'{v} AS "{k}"' for k, v in _COLUMNS.items())}
FROM recs LEFT JOIN hdr ON hdr.path = recs.path
"""

VCF_TAGGED_SQL = (
    "SELECT path, line_no, "
    + ", ".join("POS" if c == "POS" else f'NULLIF("{c}", \'NA\') AS "{c}"' for c in CALL_FILE_COLUMNS)
    + r""", replace(replace(regexp_replace(string_split_regex(path, '[/\\]')[-1], '\.vcf$', ''), '_degvcf_intervar', ''),
               '_Step9', '') AS id_genomica,
       string_split_regex(path, '[/\\]')[-2] AS id_corrida, 1 AS id_diseno
FROM (""" + VCF_CALL_TABLE_SQL + ")"
)

VCF_QUALITY_TABLE_SQL = quality_table_sql(clean_calls_sql(concatenated_sql(VCF_TAGGED_SQL)))
