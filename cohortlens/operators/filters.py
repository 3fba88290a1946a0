"""Row filters of call cleaning, quality selection and submission.

Each filter is null-aware: a missing value never makes a row vanish from
both halves of a split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ClinVar significance labels that may be submitted as benign.
SUBMITTABLE_SIGNIFICANCE = (
    "Benign",
    "Likely_benign",
    "Benign/Likely_benign",
    "Uncertain_significance",
    "Conflicting_interpretations_of_pathogenicity",
    "Conflicting_classifications_of_pathogenicity",
    "Dummy",
)

MAX_ALLELE_LENGTH = 255


def zero_depth(ref_depth: Column, alt_depth: Column) -> Column:
    """Both allele depths are 0."""
    return F.coalesce(ref_depth.bitwiseOR(alt_depth) == 0, F.lit(False))


def has_comma(c: Column) -> Column:
    return F.coalesce(c.contains(","), F.lit(False))


def allele_length_ok(ref: Column, alt: Column, max_len: int = MAX_ALLELE_LENGTH) -> Column:
    return (F.length(ref) <= max_len) & (F.length(alt) <= max_len)


def is_quality_call(dp: Column, reads_alt: Column, filt: Column, min_dp: int = 50, min_alt: int = 25) -> Column:
    """Good support: depth at least ``min_dp``, ``min_alt`` alternate reads, a passing filter."""
    return F.coalesce((dp >= min_dp) & (reads_alt >= min_alt) & (F.lower(filt) == "pass"), F.lit(False))


def quality_calls(calidades: DataFrame, min_dp: int = 50, min_alt: int = 25) -> DataFrame:
    """``calidades`` rows with good support; the genotype plays no part."""
    return calidades.filter(is_quality_call(F.col("DP"), F.col("reads_alt"), F.col("filter"), min_dp, min_alt))


def is_submittable(clnsig: Column, allowed: Iterable[str] = SUBMITTABLE_SIGNIFICANCE) -> Column:
    """Exact match against the allowed labels; null and compound labels are false."""
    return F.coalesce(clnsig.isin(list(allowed)), F.lit(False))


def has_text(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def split_unresolved(candidates: DataFrame, name: str = "HGVS") -> tuple[DataFrame, DataFrame]:
    """(rows with a standard name, rows without one)."""
    ok = has_text(F.col(name))
    return candidates.filter(ok), candidates.filter(~ok)


def split_by_significance(candidates: DataFrame, allowed: Iterable[str] = SUBMITTABLE_SIGNIFICANCE,
                          column: str = "CLNSIG") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by the significance allow-list; together they are the input."""
    ok = is_submittable(F.col(column), allowed)
    return candidates.filter(ok), candidates.filter(~ok)
