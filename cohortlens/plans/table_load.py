"""Loading the seven warehouse tables from import files, under the schema's rules.

Import files are comma-separated text with a header, one folder per table.
Tables are loaded parents first.  A row is refused, under the first reason
that applies, if it breaks a length or not-null rule (``invalid``), names a
parent that isn't loaded (``orphan``), or has a primary key that a loaded row
already holds (``repeated``).  Refused rows are kept with their reason, and a
refused parent makes its children orphans, so the loaded tables break no rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.broadcast import bounded_broadcast
from cohortlens.operators.upkeep import conform_table
from cohortlens.plans.ingest import save_stage
from cohortlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS, columns, not_null_columns, struct
from cohortlens.session import even_scans, small_scans
from cohortlens.sources.delimited import read_delimited, write_delimited

LOAD_ORDER = ("diseno", "paciente", "clinvar", "corrida", "variantes", "reporte_clinvar", "calidades")
REASONS = ("invalid", "orphan", "repeated")
ROWS_PER_FILE = 200_000  # some 20 MB of calls


def write_import_files(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Writes each table as import files below ``folder``; nulls, empty text, quotes and line breaks survive."""
    for name, table in tables.items():
        with small_scans(table.sparkSession), even_scans(table.sparkSession):
            write_delimited(table, f"{folder}/{name}", rows_per_file=ROWS_PER_FILE)


def read_import_file(spark: SparkSession, path: str, table: str, loaded_at) -> DataFrame:
    """Import files in the table's layout and types, stamped with the load time.

    A text that isn't of its column's type reads as null, which the rules then judge.
    """
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in columns(table)])
    return conform_table(read_delimited(spark, path, as_text), table, loaded_at)


def breaks_rule(table: str) -> Column:
    """True for rows that break a length or not-null rule of ``table``."""
    broken = F.lit(False)
    for name, limit in TEXT_LIMITS[table].items():
        broken = broken | F.coalesce(F.length(name) > limit, F.lit(False))
    for name in not_null_columns(table):
        broken = broken | F.col(name).isNull()
    return broken


def judge_rows(rows: DataFrame, table: str, loaded: Mapping[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``reason``: why a row is refused, null if it is to be loaded.

    ``loaded`` has the parent tables; ``stored`` the rows that ``table`` has
    already.  Of rows that share a new key the first by all columns is loaded.
    """
    judged = rows.withColumn("reason", F.when(breaks_rule(table), "invalid"))
    for child, parent, child_cols, parent_cols in FOREIGN_KEYS:
        if child != table:
            continue
        # Parents have one row per key.  Only keys are joined, and a key with a null names no parent.
        keys = loaded[parent].select(*[F.col(p).alias(f"_{c}") for p, c in zip(parent_cols, child_cols)], F.lit(True).alias("_found"))
        match, complete = F.lit(True), F.lit(True)
        for c in child_cols:
            match, complete = match & (F.col(c) == F.col(f"_{c}")), complete & F.col(c).isNotNull()
        judged = (judged.join(bounded_broadcast(keys), match, "left")
                  .withColumn("reason", F.coalesce("reason", F.when(complete & F.col("_found").isNull(), "orphan")))
                  .select(*rows.columns, "reason"))
    pk = PRIMARY_KEYS[table]
    rest = [F.col(c).asc_nulls_last() for c in rows.columns if c not in pk] or [F.lit(1)]
    fit = judged.filter("reason IS NULL").drop("reason")
    if stored is not None:
        held = stored.select(*pk, F.lit("repeated").alias("_held"))
        fit = fit.join(held, pk, "left")
    else:
        fit = fit.withColumn("_held", F.lit(None).cast("string"))
    place = F.row_number().over(Window.partitionBy(*pk).orderBy(*rest))
    fit = fit.withColumn("reason", F.coalesce("_held", F.when(place > 1, "repeated")))
    return judged.filter("reason IS NOT NULL").unionByName(fit.select(*rows.columns, "reason"))


def load_tables(spark: SparkSession, folder: str, loaded_at, out: str, stored: str | None = None) -> DataFrame:
    """Loads the import files below ``folder`` and returns what became of their rows, one row per table.

    Writes each table to ``out/<table>`` and its refused rows with their
    ``reason`` to ``out/refused/<table>``.  ``stored`` is the ``out`` of an
    earlier load, whose rows are taken over unchanged, so loading the same
    files again adds nothing.  rows = invalid + orphan + repeated + loaded.
    """
    loaded: dict[str, DataFrame] = {}
    counts = None
    for table in LOAD_ORDER:
        before = spark.read.schema(struct(table)).parquet(f"{stored}/{table}") if stored else None
        rows = read_import_file(spark, f"{folder}/{table}", table, loaded_at)
        judged = save_stage(judge_rows(rows, table, loaded, before), f"{out}/judged/{table}")
        judged.filter("reason IS NOT NULL").write.parquet(f"{out}/refused/{table}")
        new = judged.filter("reason IS NULL").select(*columns(table))
        loaded[table] = save_stage(new if before is None else before.unionByName(new), f"{out}/{table}")
        count = judged.agg(F.count("*").alias("rows"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
                           F.count_if(F.col("reason").isNull()).alias("loaded")).select(F.lit(table).alias("table_name"), "*")
        counts = count if counts is None else counts.unionByName(count)
    return counts
