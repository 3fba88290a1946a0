"""Warehouse upkeep: rule checks, loading with quarantine, and upserts by key.

Parquet tables have no key constraints, so the schema's rules are checked by
queries: ``column_violations`` (NOT NULL and text length), ``key_violations``
(repeated primary keys) and ``orphan_rows`` (foreign keys without a parent).
Loading adds batches by primary key and returns the new table as a
DataFrame, to be written to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import timestamp_lit
from cohortlens.operators.dedup import keep_first, keep_first_of_few
from cohortlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TEXT_LIMITS, VK, columns, not_null_columns


# ----------------------------------------------------------------- rule checks


def column_violation_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, rule, rows) for every rule of ``table`` broken at least once.

    One pass over the table: every rule is a conditional count of the same
    aggregation.
    """
    checks: list[tuple[str, str, Column]] = []
    for col, limit in TEXT_LIMITS[table].items():
        checks.append((col, "length", F.length(F.col(col)) > limit))
    for col in not_null_columns(table):
        checks.append((col, "not_null", F.col(col).isNull()))
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("rows"))
        for i, (col, rule, _) in enumerate(checks)
    ])
    exploded = counts.select(F.explode(rows).alias("v")).select("v.*")
    return exploded.filter(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "rule", F.col("rows").cast("long")
    )


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` that break a NOT NULL or length rule, with a ``reasons`` array."""
    reasons = [F.when(F.length(F.col(c)) > n, F.lit(f"{c} longer than {n}")) for c, n in TEXT_LIMITS[table].items()]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in not_null_columns(table)]
    flagged = df.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return flagged.filter(F.size("reasons") > 0)


def type_violations(df: DataFrame, table: str, wrong: dict[str, tuple[Column, Column]]) -> DataFrame:
    """(table_name, column_name, rule, value, rows): supplied texts that their column can't hold, with their counts.

    ``wrong`` gives for each column the text it is read from and the value it
    is read as; a text that is there but gives no value breaks the rule.
    """
    found = F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.when(value.isNull(), text).alias("value")) for name, (text, value) in wrong.items()
    ]), lambda v: v["value"].isNotNull())
    counts = df.select(F.explode(found).alias("v")).groupBy("v.column_name", "v.value").agg(F.count("*").alias("rows"))
    return counts.select(F.lit(table).alias("table_name"), "column_name", F.lit("type").alias("rule"), "value", "rows")


def key_text(cols: Sequence[str]) -> Column:
    """Key values joined with ``|``, a null as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def key_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, key_text, rows) for every primary key value held by two or more rows."""
    pk = PRIMARY_KEYS[table]
    counts = df.groupBy(*pk).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
    return counts.select(F.lit(table).alias("table_name"), key_text(pk).alias("key_text"), F.col("rows").cast("long"))


def orphan_count(child: DataFrame, parent: DataFrame, child_cols: Sequence[str], parent_cols: Sequence[str]) -> DataFrame:
    """One row: how many child rows have a full key that no parent row has.

    Child keys are counted first (partial aggregation collapses a key held
    by millions of rows to one row per task), so the anti join moves one row
    per distinct key, never the child table itself.
    """
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    complete = F.lit(True)
    for c in child_cols:
        complete = complete & F.col(c).isNotNull()
    per_key = child.select(*child_cols).filter(complete).groupBy(*child_cols).agg(F.count("*").alias("n"))
    missing = per_key.join(keys, list(child_cols), "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphans"))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(child, parent, key_columns, orphans) for each of the six foreign keys, zeros included."""
    parts = []
    for child, parent, child_cols, parent_cols in FOREIGN_KEYS:
        counts = orphan_count(tables[child], tables[parent], child_cols, parent_cols)
        parts.append(counts.select(
            F.lit(child).alias("child"), F.lit(parent).alias("parent"),
            F.lit(",".join(child_cols)).alias("key_columns"), F.col("orphans").cast("long"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- loading


def quarantine_split(df: DataFrame, table: str, limits: dict[str, int] | None = None,
                     required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(rows within the rules, rule-breaking rows with their ``reasons``)."""
    limits = TEXT_LIMITS[table] if limits is None else limits
    reasons = [F.when(F.length(F.col(c)) > n, F.lit(f"{c} longer than {n}")) for c, n in limits.items()]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in required]
    flagged = df.withColumn("reasons", F.array_compact(F.array(*reasons)))
    ok = F.size("reasons") == 0
    return flagged.filter(ok).drop("reasons"), flagged.filter(~ok)


def load_patients(patients: DataFrame, load_time) -> tuple[DataFrame, DataFrame]:
    """(paciente, quarantine): one row per patient id, the smallest by (sexo, dx, historia), nulls first."""
    ok, bad = quarantine_split(patients.select("id_genomica", "sexo", "dx_presuntivo", "historia_clinica"),
                               "paciente", required=["id_genomica"])
    order = [F.col(c).asc_nulls_first() for c in ("sexo", "dx_presuntivo", "historia_clinica")]
    one = keep_first(ok, ["id_genomica"], order)
    return one.withColumn("created_at", timestamp_lit(load_time)).select(*columns("paciente")), bad


def load_runs(runs: DataFrame, load_time) -> tuple[DataFrame, DataFrame]:
    """(corrida, quarantine): one row per (run, design), the earliest date, null first."""
    ok, bad = quarantine_split(runs.select("id_corrida", F.col("id_diseno").cast("int").alias("id_diseno"), "fecha"),
                               "corrida", limits={"id_corrida": TEXT_LIMITS["corrida"]["id_corrida"]},
                               required=["id_corrida", "id_diseno"])
    one = keep_first(ok, ["id_corrida", "id_diseno"], [F.col("fecha").asc_nulls_first()])
    return one.withColumn("created_at", timestamp_lit(load_time)).select(*columns("corrida")), bad


def dedup_quality_batch(stage_two: DataFrame, large: bool = False) -> DataFrame:
    """A ``calidades`` batch with one row per primary key: the call that came first.

    Few calls share a key, so of a ``large`` saved stage only those are moved.
    """
    from cohortlens.plans.ingest import quality_table
    batch = quality_table(stage_two, keep_origin=True)
    first = (keep_first_of_few if large else keep_first)(batch, PRIMARY_KEYS["calidades"], [F.col("path"), F.col("line_no")])
    return first.select(*columns("calidades"))


def upsert_keep_stored(current: DataFrame, batch: DataFrame, keys: Sequence[str], load_time, one_per_key: bool = False) -> DataFrame:
    """Stored rows win; batch rows of new keys are added with ``created_at`` = load time.

    Loading the same batch twice gives the same table.  Of batch rows that
    share a new key the first in the order of all columns is added;
    ``one_per_key`` says that none do, so they need not be sorted for it.
    """
    rest = [F.col(c).asc_nulls_last() for c in batch.columns if c not in keys]
    first = batch if one_per_key else keep_first(batch, list(keys), rest or [F.lit(1)])
    new = first.join(current.select(*keys).distinct(), list(keys), "left_anti")
    new = new.withColumn("created_at", timestamp_lit(load_time))
    return current.unionByName(new.select(*current.columns))


def upsert_newer(current: DataFrame, batch: DataFrame, key: str, date_col: str, load_time,
                 batch_order: Sequence[Column]) -> DataFrame:
    """Per key: the batch row if the key is new or its date is on or after the stored one
    (stamped ``last_update`` = load time), else the stored row unchanged.

    ``batch_order`` picks the batch row of a key the batch holds twice.
    """
    one = keep_first(batch, [key], list(batch_order))
    cols = current.columns
    b = one.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    s = current.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    joined = s.join(b, F.col(f"s_{key}") == F.col(f"b_{key}"), "full_outer")
    take_batch = F.col(f"b_{key}").isNotNull() & (
        F.col(f"s_{key}").isNull() | F.coalesce(F.col(f"b_{date_col}") >= F.col(f"s_{date_col}"), F.lit(False))
    )
    out = []
    for c in cols:
        batch_value = timestamp_lit(load_time) if c == "last_update" else F.col(f"b_{c}")
        out.append(F.when(take_batch, batch_value).otherwise(F.col(f"s_{c}")).alias(c))
    return joined.select(*out)


def apply_clinvar_ids(variantes: DataFrame, matches: DataFrame) -> DataFrame:
    """Replaces ``id_clinvar`` of matched variants by the highest matched id; nothing else changes.

    Ids compare as numbers; non-numeric ids rank below numeric ones, then by text.
    """
    m = matches.filter(F.col("id_clinvar").isNotNull())
    numeric = F.col("id_clinvar").try_cast("decimal(38,0)")
    rank = F.struct(numeric.isNotNull().alias("is_number"), numeric.alias("number"), F.col("id_clinvar").alias("text"))
    best = m.groupBy(*VK).agg(F.max_by(F.col("id_clinvar"), rank).alias("_new_id"))
    joined = variantes.join(best, VK, "left")
    return joined.withColumn("id_clinvar", F.coalesce(F.col("_new_id"), F.col("id_clinvar"))).select(*variantes.columns)


def conform_table(df: DataFrame, table: str, loaded_at=None) -> DataFrame:
    """``df`` in the layout of a warehouse table: its columns in order, cast to their types.

    Casts are ``try_cast``: a value of the wrong type becomes null, which the
    NOT NULL checks then report.  Missing columns are null.  ``loaded_at``
    stamps ``created_at`` (``last_update`` for ``clinvar``).
    """
    from cohortlens.schemas import WAREHOUSE
    stamp_col = "last_update" if table == "clinvar" else "created_at"
    present = set(df.columns)
    out = []
    for name, dtype in WAREHOUSE[table]:
        if name == stamp_col and loaded_at is not None:
            out.append(timestamp_lit(loaded_at).alias(name))
        elif name in present:
            out.append(F.col(name).try_cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)
