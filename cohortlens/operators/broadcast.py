"""Broadcasting a join side only when its size is known to be small.

A broadcast copies a table to every executor, so it is safe only for a side
whose size has a bound.  ``bounded_broadcast`` checks the row count with a
cheap count first; a side above the bound is returned unchanged and
the join stays a shuffle join (adaptive execution may still broadcast it
when its run-time size turns out small).
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import small_scans

# Lookup sides up to this many rows are broadcast (a few MB at most).
DEFAULT_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every task counts its own."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                      bounded_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` as it is.

    ``bounded_by`` names a cheaper table with at least as many rows as
    ``df`` (the input ``df`` was derived from by filters, joins on its key or
    grouping); its count is checked instead, so the check never runs the plan
    of ``df`` itself.
    """
    if row_count_at_most(bounded_by if bounded_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def fills_cluster(df: DataFrame, min_partitions: int | None = None) -> bool:
    """True when small scans of ``df`` give at least ``min_partitions`` tasks (default: the cluster's cores)."""
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        with small_scans(df.sparkSession):
            return df.rdd.getNumPartitions() >= wanted
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without direct access to the partitions (remote sessions) keep the scan as it is.
        return True


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's cores).

    A scan of few large row groups gives few tasks; the row-wise work after
    it (parsing, tagging, pre-shuffle sorting) then runs on a few cores.  A
    round-robin repartition spreads it.  It moves every row, so it is for small
    tables only: one that gives enough small scans is left as it is.
    """
    if fills_cluster(df, min_partitions):
        return df
    return df.repartition(min_partitions or df.sparkSession.sparkContext.defaultParallelism)
