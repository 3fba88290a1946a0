"""Saving intermediate tables where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import work_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    What is read back no longer depends on the work before it, so a lost
    executor costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table (doc_id, text, lang, source, n_chars) of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns inside one, ``row``, so that no name of theirs can clash with further columns."""
    return docs.select(F.struct("*").alias("row"))


def unpacked(rows: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` out of ``row``, then ``added``, which replace those of the same name."""
    taken = {name.lower() for name in added}
    return rows.select(*[F.col(f"row.`{name}`").alias(name) for name in names if name.lower() not in taken], *added)


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def array_constant(values: list[int]) -> Column:
    """An array of longs as one constant, which stays small in the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")
