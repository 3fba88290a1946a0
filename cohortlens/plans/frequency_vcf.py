"""The hospital's variant frequencies as one sorted VCF file, for tools that annotate new samples with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.named_files import write_named_files
from cohortlens.sources.text_lines import number_lines

COLUMNS = ["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO"]
INFO = {  # key in the file: column of the frequencies, meaning
    "PATIENTS": ("cantidad_pacientes", "Patients with a good-quality call of the variant"),
    "TOTAL": ("pacientes_cohorte", "Registered patients with any call"),
    "PCT": ("frecuencia", "Patients with the variant in percent of all registered ones"),
}
HEADER = ["##fileformat=VCFv4.2", *(f'##INFO=<ID={key},Number=1,Type=Integer,Description="{meaning}">' for key, (_, meaning) in INFO.items()),
          "\t".join(COLUMNS)]
NAMED_CHROMOSOMES = [*map(str, range(1, 23)), "X", "Y", "M"]  # in the order of the file; all others follow


def shown(column: str) -> Column:
    """A value as the file has it; a null is a dot."""
    return F.coalesce(F.col(column).cast("string"), F.lit("."))


def frequency_records(frequencies: DataFrame, path: str) -> DataFrame:
    """(record_no, line): the records of the file at ``path``, numbered from 1 in its order.

    They are sorted and numbered in parallel; no task holds all of them.
    """
    info = F.concat_ws(";", *[F.concat(F.lit(f"{key}="), shown(column)) for key, (column, _) in INFO.items()])
    line = F.concat_ws("\t", F.concat(F.lit("chr"), shown("cromosoma")), shown("posicion"), F.lit("."), shown("referencia"), shown("alternativo"),
                       F.lit("."), F.lit("."), info)
    place = F.array_position(F.array(*map(F.lit, NAMED_CHROMOSOMES)), F.col("cromosoma"))
    ordered = frequencies.withColumn("line", line).orderBy(
        F.when(place > 0, place).otherwise(len(NAMED_CHROMOSOMES) + 1), shown("cromosoma"), "posicion", shown("referencia"), shown("alternativo"), "line")
    scanned = ordered.select(F.lit(path).alias("path"), F.spark_partition_id().cast("long").alias("block"), F.monotonically_increasing_id().alias("rid"), "line")
    return number_lines(scanned).select(F.col("line_no").alias("record_no"), "line")


def write_frequency_vcf(frequencies: DataFrame, path: str) -> DataFrame:
    """Writes one VCF file of ``frequencies`` to ``path``; returns its records (record_no, line).

    ``frequencies`` has the columns of ``frequency_by_level``, of one level.
    One task writes the lines as they come, so the file may be of any size.
    A table without rows gives a file of header lines.
    """
    records = frequency_records(frequencies, path)
    header = frequencies.sparkSession.createDataFrame([(i - len(HEADER), line) for i, line in enumerate(HEADER)], "record_no long, line string")
    write_named_files(header.union(records).withColumn("file", F.lit(path)), ["record_no"])
    return records
