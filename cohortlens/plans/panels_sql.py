"""Panel designs stated in DuckDB SQL over the input tables as views."""

from __future__ import annotations

PANEL_GENE_TOKENS_SQL = r"""
WITH names AS (
    SELECT DISTINCT path, name FROM panel_regions
    WHERE name IS NOT NULL AND NOT starts_with(name, 'chr') AND NOT regexp_full_match(name, '[0-9]+')
),
tokens AS (SELECT DISTINCT path, unnest(string_split(name, ',')) AS token FROM names)
SELECT DISTINCT t.path, CASE WHEN starts_with(t.token, 'ENS') THEN g.symbol ELSE t.token END AS symbol
FROM tokens t LEFT JOIN gene_ids g ON g.gene_id = t.token
WHERE (CASE WHEN starts_with(t.token, 'ENS') THEN g.symbol ELSE t.token END) IS NOT NULL
"""

DISENO_SQL = f"""
WITH tokens AS ({PANEL_GENE_TOKENS_SQL}),
lists AS (
    SELECT path, string_agg(sym, '-' ORDER BY sym) AS genes
    FROM (SELECT DISTINCT path, replace(symbol, '-', '_') AS sym FROM tokens) GROUP BY path
)
SELECT CAST(row_number() OVER (ORDER BY m.line_no) AS INTEGER) AS id_diseno, m.laboratorio, m.empresa,
       CAST(m.anio AS INTEGER) AS anio, m.tecnologia AS tech_sec, m.tipo AS tipo_sec,
       coalesce(l.genes, '') AS genes, CAST(NULL AS TIMESTAMP) AS created_at
FROM panel_manifest m LEFT JOIN lists l ON l.path = m.path
"""
