"""People registered under two patient ids, found by their nearly equal genotypes.

A patient's profile is the set of variants with their genotypes among the
good-quality calls.  Two profiles are alike if at least a given share of what
either has is in both.  Then they also share one of the rarest items of each
(an exact bound, not a chance): a profile of n items can only miss a share of
them, so one of its first ones, in any fixed order, is common.  In the order
of rarity that makes for few candidates, since unrelated patients have common
variants in common, not rare ones.  Candidates are compared on whole profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.filters import quality_calls
from cohortlens.plans.ingest import save_stage
from cohortlens.schemas import VK
from cohortlens.session import work_dir


def alike_patients(calidades: DataFrame, percent: int = 80, least_items: int = 20) -> DataFrame:
    """(id_a, id_b, shared, likeness) for every two patients whose profiles are at least ``percent``% alike.

    ``shared`` counts the items in both profiles, ``likeness`` divides it by
    the items in either.  id_a is the smaller id.  Profiles of fewer than
    ``least_items`` items say too little and are left out.
    """
    spark = calidades.sparkSession
    items = quality_calls(calidades).select("id_genomica", F.xxhash64(*VK, "GT").alias("item")).distinct()
    sizes = items.groupBy("id_genomica").agg(F.count("*").alias("n")).filter(F.col("n") >= least_items)
    kept = save_stage(items.join(sizes, "id_genomica"), work_dir(spark, "profile_items"))
    holders = kept.groupBy("item").agg(F.count("*").alias("holders")).filter("holders > 1")
    # Items of one patient alone come first in the order of rarity, but can't be shared.
    order = Window.partitionBy("id_genomica").orderBy("holders", "item")
    may_miss = F.expr(f"n - (n * {percent} + 99) div 100 + 1")
    common = kept.join(holders, "item").withColumn("place", F.row_number().over(order))
    alone = F.col("n") - F.count("*").over(Window.partitionBy("id_genomica"))
    first = save_stage(common.withColumn("alone", alone).filter(F.col("place") + F.col("alone") <= may_miss)
                       .select("item", "id_genomica", "n"), work_dir(spark, "rare_items"))
    a, b = (first.select("item", F.col("id_genomica").alias(f"id_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    near = (F.col("id_a") < F.col("id_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = a.join(b, "item").filter(near).select("id_a", "id_b", "n_a", "n_b").distinct()
    # A profile is bounded by what one genome holds.
    whole = kept.groupBy("id_genomica").agg(F.collect_list("item").alias("items"))
    for side in "ab":
        pairs = pairs.join(whole.select(F.col("id_genomica").alias(f"id_{side}"), F.col("items").alias(f"items_{side}")), f"id_{side}")
    counted = pairs.select("id_a", "id_b", F.size(F.array_intersect("items_a", "items_b")).cast("long").alias("shared"), (F.col("n_a") + F.col("n_b")).alias("both"))
    either = F.col("both") - F.col("shared")
    return counted.filter(100 * F.col("shared") >= percent * either).select("id_a", "id_b", "shared", (F.col("shared") / either).alias("likeness"))
