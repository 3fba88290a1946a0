"""Reading the warehouse's input tables from a folder of Parquet files.

Each input is one Parquet dataset named ``<name>.parquet`` inside the folder.
Reading is lazy: later filters and column choices are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "call_rows", "vcf_lines", "panel_manifest", "panel_regions", "gene_ids", "gene_hits",
    "patients", "runs", "hgvs_responses", "report_lines", "variant_store", "clinvar_store",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazy access to the input tables of one folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
