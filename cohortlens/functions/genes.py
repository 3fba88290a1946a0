"""Gene names: panel labels, Ensembl ids and symbols as submitted to ClinVar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Old symbol still found in annotations and its current name.
SYMBOL_ALIASES = {"DDX58": "RIGI"}

ENSEMBL_PREFIX = "ENS"


def is_gene_label(name: Column) -> Column:
    """False for labels that are not genes: names starting ``chr`` or made only of digits."""
    return ~(name.startswith("chr") | name.rlike("^[0-9]+$"))


def gene_tokens(name: Column) -> Column:
    """The comma-separated tokens of a gene label, untrimmed."""
    return F.split(name, ",", -1)


def is_ensembl_id(token: Column) -> Column:
    return token.startswith(ENSEMBL_PREFIX)


def escape_symbol_hyphens(symbol: Column) -> Column:
    """``-`` separates the genes of a panel list, so a symbol's own ``-`` becomes ``_``."""
    return F.translate(symbol, "-", "_")


def clean_gene_symbol(gen: Column) -> Column:
    """Gene name as submitted: null if it has ``-``, else the text before the first ``.``;
    then current names for old aliases.  Null stays null."""
    base = F.when(gen.contains("-"), F.lit(None).cast("string")).otherwise(F.substring_index(gen, ".", 1))
    expr = base
    for old, new in SYMBOL_ALIASES.items():
        expr = F.when(base == old, F.lit(new)).otherwise(expr)
    return expr


def needs_symbol_check(cleaned: Column) -> Column:
    """Only a single real symbol is checked: no ``,``, not ``chr...``, not all digits."""
    return (~cleaned.contains(",")) & is_gene_label(cleaned)
