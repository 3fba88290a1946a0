"""Genotype coding: base genotypes to allele-index genotypes.

A call file writes the genotype with bases (``C/T``, ``T|T``, ``./T``).  The
warehouse stores it unphased and by allele index against the call's REF and
ALT.  Only the first two alleles count; a part that is neither REF, ALT nor
``.`` is "other".

==========  ======  ======  ======  ======
first \\ 2nd  REF     ALT     ``.``   other
==========  ======  ======  ======  ======
REF         0/0     0/1     null    null
ALT         0/1     1/1     ./1     ./.
``.``       null    ./1     null    null
other       null    ./.     null    ./.
==========  ======  ======  ======  ======

``encode_genotype`` gives that table (null for a single allele).  The
warehouse column is NOT NULL, so ``encode_genotype_filled`` codes REF with
``.`` as ``./0`` and every other null as ``./.``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genotype_alleles(gt: Column) -> Column:
    """The alleles of a genotype: split on ``/`` when present, else on ``|``."""
    return F.when(gt.contains("/"), F.split(gt, "/", -1)).otherwise(F.split(gt, r"\|", -1))


def encode_genotype(gt: Column, ref: Column, alt: Column) -> Column:
    """Allele-index code of a base genotype, or null where the table above has none."""
    alleles = genotype_alleles(gt)
    a1, a2 = F.get(alleles, 0), F.get(alleles, 1)

    def is_ref(a):
        return a == ref

    def is_alt(a):
        return a == alt

    def is_dot(a):
        return a == F.lit(".")

    def is_other(a):
        return ~(is_ref(a) | is_alt(a) | is_dot(a))

    return (
        F.when(F.size(alleles) < 2, F.lit(None).cast("string"))
        .when(is_ref(a1) & is_ref(a2), "0/0")
        .when((is_ref(a1) & is_alt(a2)) | (is_alt(a1) & is_ref(a2)), "0/1")
        .when(is_alt(a1) & is_alt(a2), "1/1")
        .when((is_alt(a1) & is_dot(a2)) | (is_dot(a1) & is_alt(a2)), "./1")
        .when(
            (is_alt(a1) & is_other(a2)) | (is_other(a1) & is_alt(a2)) | (is_other(a1) & is_other(a2)),
            "./.",
        )
    )


def encode_genotype_filled(gt: Column, ref: Column, alt: Column) -> Column:
    """As ``encode_genotype``, never null: REF with ``.`` is ``./0``, anything else ``./.``."""
    alleles = genotype_alleles(gt)
    a1, a2 = F.get(alleles, 0), F.get(alleles, 1)
    ref_dot = F.size(alleles) >= 2
    ref_dot = ref_dot & (((a1 == ref) & (a2 == F.lit("."))) | ((a1 == F.lit(".")) & (a2 == ref)))
    return F.coalesce(
        encode_genotype(gt, ref, alt),
        F.when(ref_dot, F.lit("./0")),
        F.lit("./."),
    )


def bases_from_indices(gt_indices: Column, ref: Column, alt: Column) -> Column:
    """VCF genotype indices to bases: ``0`` is REF, ``k`` the k-th ALT, ``.`` stays.

    The separator (``/`` or ``|``) is kept, so a phased genotype stays phased.
    An index past the ALT list gives null for the whole genotype.
    """
    parts = F.split(gt_indices, r"[/|]", -1)
    alleles = F.concat(F.array(ref), F.split(alt, ",", -1))
    mapped = F.transform(
        parts,
        lambda p: F.when(p == ".", F.lit(".")).otherwise(
            F.get(alleles, F.when(p.rlike("^[0-9]+$"), p.try_cast("int")))
        ),
    )
    complete = F.forall(mapped, lambda m: m.isNotNull())
    joined = F.when(gt_indices.contains("|"), F.array_join(mapped, "|")).otherwise(F.array_join(mapped, "/"))
    return F.when(complete, joined)
