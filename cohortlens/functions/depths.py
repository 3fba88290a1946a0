"""Read depths reconciled across variant callers.

Each caller writes its depths in its own FORMAT fields: HaplotypeCaller,
DeepVariant and SamTools an ``AD`` list (``ref,alt``), FreeBayes ``RO`` and
``AO``, Platypus ``NR`` and ``NV``.  The reference depth is the first present
of ``NR``, ``RO`` and the first ``AD`` item; the alternate depth of ``NV``,
``AO`` and the second ``AD`` item.  The choice is made on the text, so a
present but malformed value (``7,7``, ``.``) gives null rather than falling
back to the next field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def whole_number(text: Column) -> Column:
    """Text holding a whole number (optional sign, digits, surrounding spaces) as an int;
    null otherwise, or when out of range.  ``try_cast`` rejects decimals and exponents."""
    return text.try_cast("int")


def allele_depth_item(ad: Column, index: int) -> Column:
    """Item ``index`` (0 reference, 1 alternate) of an ``AD`` list, null when absent.

    Plain substring functions, no splitting: depths are read for every call.
    """
    if index == 0:
        return F.substring_index(ad, ",", 1)
    if index == 1:
        return F.when(F.instr(ad, ",") > 0, F.substring_index(F.substring_index(ad, ",", 2), ",", -1))
    return F.get(F.split(ad, ",", -1), index)


def reference_text(nr: Column, ro: Column, ad: Column) -> Column:
    """The text the reference depth is read from."""
    return F.coalesce(nr, ro, allele_depth_item(ad, 0))


def alternate_text(nv: Column, ao: Column, ad: Column) -> Column:
    """The text the alternate depth is read from."""
    return F.coalesce(nv, ao, allele_depth_item(ad, 1))


def reference_depth(nr: Column, ro: Column, ad: Column) -> Column:
    return whole_number(reference_text(nr, ro, ad))


def alternate_depth(nv: Column, ao: Column, ad: Column) -> Column:
    return whole_number(alternate_text(nv, ao, ad))


def total_depth(dp: Column, ref_depth: Column, alt_depth: Column) -> Column:
    """A reported ``DP`` wins; else the sum of both depths, a missing side counting 0."""
    summed = F.try_add(F.coalesce(ref_depth, F.lit(0)), F.coalesce(alt_depth, F.lit(0)))
    return F.when(dp.isNotNull(), whole_number(dp)).when(
        ref_depth.isNotNull() | alt_depth.isNotNull(), summed
    )
