"""Known ids within a few typing mistakes of unknown ones.

Two texts at most two characters apart (inserted, removed or replaced) become
equal when at most two characters are removed from each.  So all texts that
this leaves of an id are its keys, ids that share a key are compared, and no
pair of ids that share none needs to be looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_MISTAKES = 2


def shortened(text: Column, times: int = MOST_MISTAKES) -> Column:
    """The text and all that is left of it when up to ``times`` characters are removed."""
    keys = F.array(text)
    for _ in range(times):
        removed = F.flatten(F.transform(keys, lambda k: F.transform(
            F.when(F.length(k) > 0, F.sequence(F.lit(1), F.length(k))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substring(k, F.lit(1), i - 1), F.substring(k, i + 1, F.length(k))))))
        keys = F.array_distinct(F.concat(keys, removed))
    return keys


def similar_ids(unknown: DataFrame, known: DataFrame, times: int = MOST_MISTAKES) -> DataFrame:
    """(orphan, suggestion, distance) for every id of ``unknown`` (orphan) and ``known`` (suggestion) at most ``times`` mistakes apart."""
    keys = [df.dropna().distinct().withColumn("key", F.explode(shortened(F.col(df.columns[0]), times))) for df in (unknown, known)]
    pairs = keys[0].join(keys[1], "key").select("orphan", "suggestion").distinct()
    return pairs.withColumn("distance", F.levenshtein("orphan", "suggestion")).filter(F.col("distance") <= times)


def suggest_parents(children: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Registered ids that the orphans of ``column`` in ``children`` may stand for.

    column_name, orphan, suggestion, distance and has_calls (whether the
    suggestion occurs among the children itself; one that doesn't is the
    likelier owner).  An orphan without any suggestion keeps one row.
    """
    used, registered = (df.select(column).dropna().distinct() for df in (children, parents))
    orphans = used.join(registered, column, "left_anti").withColumnRenamed(column, "orphan")
    found = similar_ids(orphans, registered.withColumnRenamed(column, "suggestion"))
    seen = used.select(F.col(column).alias("suggestion"), F.lit(True).alias("seen"))
    return (orphans.join(found, "orphan", "left").join(seen, "suggestion", "left")
            .select(F.lit(column).alias("column_name"), "orphan", "suggestion", "distance",
                    F.when(F.col("suggestion").isNotNull(), F.coalesce("seen", F.lit(False))).alias("has_calls")))
