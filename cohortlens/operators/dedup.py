"""Keep-first deduplication.

Several steps keep, per key, the row that came first (lowest line, highest
frequency, ...).  ``dropDuplicates`` would keep an arbitrary row, so these use
a ranking window filtered to rank 1.  Spark plans that filter as a group
limit that also runs before the shuffle, so each task ships at most one row
per key: a key held by a third of all rows costs no more than any other.

``keep_first_of_few`` gives the same rows where most keys occur only once: it
first finds out which keys repeat, and moves only their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import small_scans, work_dir

# Hashes of repeated keys that go to every task: at eight bytes each they take some 80 MB.
MAX_REPEATED = 10_000_000


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the first in ``order``.

    ``order`` must break every tie among rows that differ, or the choice is
    arbitrary.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def keep_first_of_few(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], max_repeated: int = MAX_REPEATED) -> DataFrame:
    """``keep_first`` for a large table in which few rows share their keys.

    The hashes of all keys are counted first.  Rows whose hash occurs once stay
    where they are, in their order; only the others are shuffled and compared,
    by their whole keys.  If more than ``max_repeated`` hashes occur again, all
    rows are.  ``df`` is read more than once, so it must give the same rows each time.
    """
    spark, key_hash = df.sparkSession, F.xxhash64(*keys)
    again = df.select(key_hash.alias("hash")).groupBy("hash").agg(F.count("*").alias("rows")).filter("rows > 1")
    # A short list for each range of hashes takes far less room than a row for each hash.
    lists = again.groupBy(_hash_range(F.col("hash")).alias("_range")).agg(F.collect_set(_hash_rest(F.col("hash"))).alias("_again"))
    folder = work_dir(spark, "repeated_keys")
    with small_scans(spark):
        lists.write.parquet(folder)
    repeated = spark.read.schema(lists.schema).parquet(folder)
    if (repeated.agg(F.sum(F.size("_again"))).first()[0] or 0) > max_repeated:
        return keep_first(df, keys, order)
    looked_up = df.withColumn("_hash", key_hash).join(F.broadcast(repeated), _hash_range(F.col("_hash")) == F.col("_range"), "left")
    may_repeat = F.coalesce(F.array_contains("_again", _hash_rest(F.col("_hash"))), F.lit(False))
    once, several = (looked_up.filter(rows).select(*df.columns) for rows in (~may_repeat, may_repeat))
    return once.unionByName(keep_first(several, keys, order))


def _hash_range(key_hash: Column) -> Column:
    """The upper 18 bits of a hash."""
    return F.shiftright(key_hash, 46)


def _hash_rest(key_hash: Column) -> Column:
    """The lower 31 bits of a hash."""
    return key_hash.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
