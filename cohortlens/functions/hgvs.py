"""Variant names: genomic descriptions, ClinVar name repair and normaliser answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reference build of the warehouse to the assembly name a normaliser expects.
ASSEMBLIES = {"hg38": "GRCh38", "hg19": "GRCh37"}

# Repeat notation written without brackets (`g.100CA12`) and its repair
# (`g.100CA[12]`): digits, capitals, digits; the last number is bracketed.
REPEAT_PATTERN = r"(\d+)([A-Z]+)(\d+)"
REPEAT_REPLACEMENT = "$1$2[$3]"

MANE_SELECT = "MANE Select"

# Shape of a stored normaliser answer; other keys (errors, ...) are ignored.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("normalized_description", T.StringType()),
    T.StructField("equivalent_descriptions", T.StructType([
        T.StructField("c", T.ArrayType(T.StructType([
            T.StructField("description", T.StringType()),
            T.StructField("tag", T.StructType([T.StructField("details", T.StringType())])),
        ]))),
    ])),
])


def assembly(ref_build: Column) -> Column:
    expr = None
    for build, name in ASSEMBLIES.items():
        expr = (F.when if expr is None else expr.when)(ref_build == build, F.lit(name))
    return expr


def genomic_description(ref_build: Column, cromosoma: Column, posicion: Column,
                        referencia: Column, alternativo: Column) -> Column:
    """``GRCh38(chr3):g.100C>T``; insertions and deletions use the same REF>ALT form.

    Null for a build other than hg38 or hg19.
    """
    return F.concat(
        assembly(ref_build), F.lit("(chr"), cromosoma, F.lit("):g."), posicion.cast("string"),
        referencia, F.lit(">"), alternativo,
    )


def repair_hgvs_repeat(name: Column) -> Column:
    """``g.100CA12`` becomes ``g.100CA[12]``; other names are unchanged; null stays null."""
    return F.regexp_replace(name, REPEAT_PATTERN, REPEAT_REPLACEMENT)


def transcript_description(description: Column) -> Column:
    """``NC_1.1(NM_2.1):c.5C>T`` to ``NM_2.1:c.5C>T``: the text after the first ``(``,
    every ``)`` removed.  Null when there is no ``(``."""
    pos = F.instr(description, "(")
    after = F.substring(description, pos + 1, 1 << 30)
    return F.when(pos > 0, F.replace(after, F.lit(")"), F.lit("")))


def select_hgvs(response: Column) -> Column:
    """The single standard name in a stored normaliser answer, or null.

    A non-empty ``normalized_description`` is taken unchanged.  Otherwise the
    first ``equivalent_descriptions.c`` entry tagged ``MANE Select``, else the
    first entry, reduced to its transcript description.  Empty answers, error
    answers, missing or empty lists and unparsable text give null.
    """
    parsed = F.from_json(response, RESPONSE_SCHEMA)
    normalized = parsed["normalized_description"]
    entries = parsed["equivalent_descriptions"]["c"]
    mane = F.get(F.filter(entries, lambda e: e["tag"]["details"] == MANE_SELECT), 0)
    chosen = F.coalesce(mane, F.get(entries, 0))
    return F.when((normalized.isNotNull()) & (normalized != ""), normalized).otherwise(
        transcript_description(chosen["description"])
    )
