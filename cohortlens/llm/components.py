"""Connected components of a link table, by alternating star operations.

Each node ends up linked to the smallest node it can reach.  A large-star step
links every node's larger neighbours to its smallest neighbour, a small-star
step does the same for its smaller neighbours; both keep the components and
together they converge in a logarithmic number of rounds.  Every round is a
grouped minimum and a join, saved to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import save


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step over ``links`` (a, b with a > b): both columns hold node ids."""
    if larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        # The node itself hangs below its smallest neighbour too.
        moved = moved.select("b", "m").union(least.select(F.col("a").alias("b"), "m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b: comparable ids) that isn't its component's smallest.

    Self-links and repeated or reversed links change nothing; no links give no rows.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = save(ordered, "links"), None
    while True:
        # Equal tables have equal counts and hash sums; a star forest is where neither step changes anything.
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        current = save(_star(_star(current, larger=True), larger=False), "links")
