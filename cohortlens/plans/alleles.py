"""Sites with several alternate alleles, split into one call for each allele.

Cleaning drops such sites, since their depths and genotype describe several
alleles at once.  Split first, each allele has its own: its item of every
per-allele depth list, a genotype that tells only this allele from the
reference, and the shortest REF and ALT that describe it, so that it gets the
same variant key as the same change called alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.genotype import genotype_alleles
from cohortlens.operators.filters import has_comma

NO_ALLELE = ("", ".", "*")


def list_item(text: Column, index: Column) -> Column:
    """Item ``index`` (from 0) of a comma-separated list, null when absent."""
    return F.get(F.split(text, ",", -1), index)


def shared_start(a: Column, b: Column) -> Column:
    """How many characters two texts begin with in common, leaving each at least one."""
    equal = F.zip_with(F.split(a, "(?!$)"), F.split(b, "(?!$)"), lambda x, y: x == y)
    differs = F.array_position(equal, F.lit(False))
    shorter = F.least(F.length(a), F.length(b))
    return F.least(F.when(differs > 0, differs - 1).otherwise(shorter), shorter - 1).cast("int")


def split_alleles(stage_one: DataFrame) -> DataFrame:
    """Stage-one calls with one row for each alternate allele of a site; other calls stay as they are.

    An allele listed twice gives one row, and empty, missing (``.``), deleted
    (``*``) and reference items give none.  Alleles of the genotype other than
    REF and the row's own count as missing.
    """
    c, several = F.col, has_comma(F.col("ALT"))
    items = F.split(c("ALT"), ",", -1)
    wanted = F.filter(F.transform(items, lambda item, i: F.struct(i.alias("i"), item.alias("item"))),
                      lambda x: (F.array_position(items, x["item"]) == x["i"] + 1) & ~x["item"].isin(*NO_ALLELE) & ~x["item"].eqNullSafe(c("REF")))
    whole = F.array(F.struct(F.lit(0).alias("i"), c("ALT").alias("item")))
    rows = stage_one.withColumns({"_several": several, "_allele": F.explode(F.when(several, wanted).otherwise(whole))})
    k, item = c("_allele.i"), c("_allele.item")
    # Cut the shared end first, then the shared start.
    end = F.when(c("_several"), shared_start(F.reverse(c("REF")), F.reverse(item))).otherwise(0)
    rows = rows.withColumn("_end", end)
    ref, alt = (F.expr(f"left({text}, length({text}) - _end)") for text in ("REF", "_allele.item"))
    rows = rows.withColumns({"_ref": ref, "_alt": alt})
    rows = rows.withColumn("_start", F.when(c("_several"), shared_start(c("_ref"), c("_alt"))).otherwise(0))
    new_ref, new_alt = F.expr("substring(_ref, _start + 1)"), F.expr("substring(_alt, _start + 1)")
    genotype = F.array_join(F.transform(genotype_alleles(c("GT")), lambda a: F.when(a == c("REF"), new_ref).when(a == item, new_alt).otherwise(".")), "/")
    # A column of its own: beside the new REF, the rule would read that instead of the old one.
    rows = rows.withColumn("_genotype", genotype)
    changed = {
        "REF": new_ref, "ALT": new_alt, "POS": c("POS") + c("_start"), "GT": c("_genotype"),
        "NR": list_item(c("NR"), k), "NV": list_item(c("NV"), k), "AO": list_item(c("AO"), k),
        "AD": F.concat_ws(",", list_item(c("AD"), F.lit(0)), list_item(c("AD"), k + 1)),
    }
    return rows.select(*[F.when(c("_several"), changed[n]).otherwise(c(n)).alias(n) if n in changed else c(n) for n in stage_one.columns])
