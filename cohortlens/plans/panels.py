"""Panel designs: the ``diseno`` table from a design manifest and its BED files.

Each manifest row names a BED file; the genes of a design are the names in
the BED's fourth column.  Labels that are not genes (``chr..`` names, bare
numbers) are dropped, comma lists split, Ensembl ids resolved to symbols
through the ``gene_ids`` lookup (unresolved ids are dropped), and the distinct
symbols, sorted, are joined with ``-`` (so a symbol's own ``-`` becomes ``_``).

BED rows are grouped per file before the gene lists are built, so a BED
shared by two designs is read and resolved once; a design whose BED has no
names gets an empty list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import genes
from cohortlens.operators.broadcast import bounded_broadcast
from cohortlens.schemas import columns
from cohortlens.sources.files import read_design_manifest, read_manifest_beds

GENE_SEPARATOR = "-"


def panel_gene_tokens(regions: DataFrame, gene_ids: DataFrame) -> DataFrame:
    """(path, symbol): the distinct gene symbols each BED file names, ``-`` kept."""
    names = regions.select("path", "name").filter(F.col("name").isNotNull())
    names = names.filter(genes.is_gene_label(F.col("name"))).distinct()
    tokens = names.select("path", F.explode(genes.gene_tokens(F.col("name"))).alias("token")).distinct()
    lookup = gene_ids.select(F.col("gene_id").alias("token"), F.col("symbol").alias("resolved"))
    ens = genes.is_ensembl_id(F.col("token"))
    resolved = tokens.join(bounded_broadcast(lookup), "token", "left")
    symbols = resolved.select(
        "path", F.when(ens, F.col("resolved")).otherwise(F.col("token")).alias("symbol")
    ).filter(F.col("symbol").isNotNull())
    return symbols.distinct()


def panel_gene_lists(tokens: DataFrame) -> DataFrame:
    """(path, genes): the sorted distinct symbols of each BED joined with ``-``.

    The list of one design is one value of the ``diseno`` table, so its
    symbols are gathered in one group; after the distinct step a group holds
    at most one row per gene of the genome (tens of thousands), whatever the
    number of BED rows.
    """
    escaped = tokens.select("path", genes.escape_symbol_hyphens(F.col("symbol")).alias("symbol")).distinct()
    return escaped.groupBy("path").agg(
        F.array_join(F.array_sort(F.collect_list("symbol")), GENE_SEPARATOR).alias("genes")
    )


def assign_design_ids(manifest: DataFrame, order_column: str = "line_no", first_id: int = 1) -> DataFrame:
    """``id_diseno``: consecutive ids from ``first_id`` in manifest order.

    The manifest is a small table (one row per panel design), so one ordered
    window over it is fine.
    """
    w = Window.orderBy(F.col(order_column))
    return manifest.withColumn("id_diseno", (F.row_number().over(w) + (first_id - 1)).cast("int"))


def next_design_id(stored: DataFrame) -> int:
    """The first id for new designs: one more than the largest stored one, 1 for an empty table."""
    return (stored.agg(F.max("id_diseno")).first()[0] or 0) + 1


def build_designs(manifest: DataFrame, regions: DataFrame, gene_ids: DataFrame, first_id: int = 1) -> DataFrame:
    """The ``diseno`` table: one row per manifest row, even one with no genes."""
    lists = panel_gene_lists(panel_gene_tokens(regions, gene_ids))
    designs = assign_design_ids(manifest, first_id=first_id)
    joined = designs.join(lists, "path", "left")
    return joined.select(
        "id_diseno", "laboratorio", "empresa", F.col("anio").cast("int").alias("anio"),
        F.col("tecnologia").alias("tech_sec"), F.col("tipo").alias("tipo_sec"),
        F.coalesce(F.col("genes"), F.lit("")).alias("genes"),
        F.lit(None).cast("timestamp").alias("created_at"),
    ).select(*columns("diseno"))


def load_design_manifests(spark: SparkSession, manifests: Sequence[str], beds: str, gene_ids: DataFrame, table: str) -> DataFrame:
    """Appends the designs of manifest files, in the order given, to the stored ``diseno`` table at ``table``.

    BED paths in a manifest are relative to the folder ``beds``; a missing BED
    file is an error, and its manifest then adds nothing.  New designs get the
    ids after the highest stored one; stored rows never change.  Returns the
    whole table.
    """
    for path in manifests:
        manifest = read_design_manifest(spark, path)
        regions = read_manifest_beds(spark, manifest, beds)
        first_id = next_design_id(spark.read.parquet(table))
        build_designs(manifest, regions, gene_ids, first_id).write.mode("append").parquet(table)
    return spark.read.parquet(table)
