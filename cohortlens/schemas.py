"""Table layouts of the variant warehouse and of its inputs.

Table and column names are the warehouse's data contract and keep their
original (Spanish) names.  Every helper here is plain data: column orders,
Spark types, text length limits, NOT NULL rules, primary and foreign keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Variant key: reference build, chromosome, position, reference and alternate allele.
VK = ["ref_build", "cromosoma", "posicion", "referencia", "alternativo"]

# Columns of a per-sample flat call file, in file order.
SITE_FIELDS = ["CHROM", "POS", "ID", "REF", "ALT", "FILTER"]
INFO_FIELDS = ["SNPEFF_GENE_ID", "VARTYPE", "CLNSIG", "CLNHGVS", "set"]
FORMAT_FIELDS = ["AD", "AO", "DP", "GQ", "GT", "NR", "NV", "PL", "RO"]
CALL_FILE_COLUMNS = SITE_FIELDS + INFO_FIELDS + FORMAT_FIELDS

# The fields that identify a repeated record inside one call file: the site
# and FORMAT fields.  INFO annotations are outside it, so the first gene wins.
CALL_RECORD_KEY = SITE_FIELDS + FORMAT_FIELDS

# Known variant callers: flag column name and the exact token in the `set` INFO field.
CALLERS = {
    "deepvariant": "DeepVariant",
    "freebayes": "FreeBayes",
    "haplotypecaller": "HaplotypeCaller",
    "platypus": "Platypus",
    "samtools": "SamTools",
}

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()

CALL_ROWS_SCHEMA = T.StructType(
    [T.StructField("path", S), T.StructField("line_no", L)]
    + [T.StructField(c, I if c == "POS" else S) for c in CALL_FILE_COLUMNS]
)

# The seven warehouse tables: ordered (column, type) pairs.
WAREHOUSE = {
    "corrida": [("id_corrida", S), ("id_diseno", I), ("fecha", D), ("created_at", TS)],
    "diseno": [
        ("id_diseno", I), ("laboratorio", S), ("empresa", S), ("anio", I),
        ("tech_sec", S), ("tipo_sec", S), ("genes", S), ("created_at", TS),
    ],
    "paciente": [
        ("id_genomica", S), ("sexo", S), ("dx_presuntivo", S), ("historia_clinica", S),
        ("created_at", TS),
    ],
    "variantes": [
        ("ref_build", S), ("cromosoma", S), ("posicion", I), ("referencia", S),
        ("alternativo", S), ("tipo", S), ("gen", S), ("id_clinvar", S), ("created_at", TS),
    ],
    "calidades": [
        ("id_genomica", S), ("id_corrida", S), ("id_diseno", I), ("ref_build", S),
        ("cromosoma", S), ("posicion", I), ("referencia", S), ("alternativo", S),
        ("GT", S), ("reads_ref", I), ("reads_alt", I), ("DP", I), ("filter", S),
        ("haplotypecaller", I), ("freebayes", I), ("samtools", I), ("platypus", I),
        ("deepvariant", I), ("created_at", TS),
    ],
    "clinvar": [
        ("id_clinvar", S), ("CLNSIG", S), ("CLNHGVS", S), ("clinvar_date", D),
        ("last_update", TS),
    ],
    "reporte_clinvar": [("id_submission", S), ("id_clinvar", S), ("created_at", TS)],
}

# Primary keys.
PRIMARY_KEYS = {
    "corrida": ["id_corrida", "id_diseno"],
    "diseno": ["id_diseno"],
    "paciente": ["id_genomica"],
    "variantes": VK,
    "calidades": ["id_genomica", "id_corrida", "id_diseno"] + VK,
    "clinvar": ["id_clinvar"],
    "reporte_clinvar": ["id_submission"],
}

# Maximum text length, in characters, of each bounded text column.
TEXT_LIMITS = {
    "corrida": {"id_corrida": 30},
    "diseno": {"laboratorio": 50, "empresa": 25, "tech_sec": 20, "tipo_sec": 20},
    "paciente": {"id_genomica": 50, "sexo": 1, "dx_presuntivo": 255, "historia_clinica": 25},
    "variantes": {
        "ref_build": 10, "cromosoma": 15, "referencia": 255, "alternativo": 255,
        "tipo": 50, "gen": 20, "id_clinvar": 50,
    },
    "calidades": {
        "ref_build": 10, "cromosoma": 15, "referencia": 255, "alternativo": 255,
        "id_genomica": 50, "id_corrida": 30, "GT": 3, "filter": 255,
    },
    "clinvar": {"id_clinvar": 50, "CLNSIG": 255, "CLNHGVS": 255},
    "reporte_clinvar": {"id_submission": 100, "id_clinvar": 50},
}

# NOT NULL columns besides the primary key columns.
NOT_NULL_EXTRA = {
    "corrida": [],
    "diseno": ["empresa", "anio", "tech_sec", "tipo_sec", "genes"],
    "paciente": [],
    "variantes": ["id_clinvar"],
    "calidades": ["GT", "reads_ref", "reads_alt", "DP", "filter"],
    "clinvar": ["CLNSIG", "CLNHGVS"],
    "reporte_clinvar": ["id_clinvar"],
}

# Foreign keys: (child table, parent table, child columns, parent columns).
FOREIGN_KEYS = [
    ("calidades", "paciente", ["id_genomica"], ["id_genomica"]),
    ("calidades", "variantes", VK, VK),
    ("calidades", "corrida", ["id_corrida", "id_diseno"], ["id_corrida", "id_diseno"]),
    ("variantes", "clinvar", ["id_clinvar"], ["id_clinvar"]),
    ("reporte_clinvar", "clinvar", ["id_clinvar"], ["id_clinvar"]),
    ("corrida", "diseno", ["id_diseno"], ["id_diseno"]),
]


def columns(table: str) -> list[str]:
    """Column names of a warehouse table, in order."""
    return [name for name, _ in WAREHOUSE[table]]


def struct(table: str) -> T.StructType:
    """Spark schema of a warehouse table."""
    return T.StructType([T.StructField(n, t) for n, t in WAREHOUSE[table]])


def not_null_columns(table: str) -> list[str]:
    """Every NOT NULL column of a table: its key columns, then the others."""
    cols = list(PRIMARY_KEYS[table])
    for c in NOT_NULL_EXTRA[table]:
        if c not in cols:
            cols.append(c)
    return cols
