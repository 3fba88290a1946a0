"""VCF files as a Spark data source: ``spark.read.format("vcf").load(folder)``.

``register`` makes the format known to a session.  A row is one record: the
ten fields of a single-sample VCF as they stand, the sample that the file's
header names, and ``line_start``, the byte its line begins at (for compressed
files, in the text they hold).  ``flatten_fields`` turns such rows into the
flat call table.

* Options: ``path`` is a file, or a folder whose ``.vcf`` and ``.vcf.gz`` files
  are read, those in subfolders too; ``splitBytes`` is how much one task
  reads: part of a large file or several small ones.  No compressed file is split.
* Option ``regions`` names what to read, as in ``1:100-200,X``: whole
  chromosomes, or positions of one from the first to the last; other records
  are never handed to Spark.  Filters of a DataFrame aren't passed to the
  reader: Spark 4.1 keeps those of one query for the next on the same
  DataFrame, which then lacks rows.
* ``path`` values are the file system's own, without a scheme.
* A file that names more than one sample is an error; one without a header
  has null samples.  A field that a line lacks is null, as is a POS that isn't
  a number.  Blank lines are no records.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from cohortlens.sources.named_files import file_system
from cohortlens.sources.vcf import flat_columns

FIELDS = ["CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", "CALL"]
SCHEMA = "path string, line_start long, sample string, " + ", ".join(f"{name} {'int' if name == 'POS' else 'string'}" for name in FIELDS)
ARROW = pa.schema([("path", pa.string()), ("line_start", pa.int64()), ("sample", pa.string()),
                   *((name, pa.int32() if name == "POS" else pa.string()) for name in FIELDS)])
SPLIT_BYTES = 128 << 20
BATCH = 10_000  # records handed to Spark at a time


@dataclass
class Split:
    """The lines of ``path`` that begin at ``start`` or later, but before ``end``."""
    path: str
    start: int
    end: int | None


@dataclass
class Share(ds.InputPartition):
    """What one task reads: a part of a large file, or many small files."""
    splits: list[Split]


def position(text: str | None) -> int | None:
    """A record's POS, or null if it isn't a whole number that fits."""
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text) if abs(int(text)) < 1 << 31 else None


def regions(text: str) -> dict[str, list[tuple[int | None, int | None]]]:
    """First and last position of the regions of each chromosome; none for a whole one."""
    found: dict[str, list[tuple[int | None, int | None]]] = {}
    for region in text.split(","):
        chromosome, first, last = re.fullmatch(r"\s*(.+?)(?::([0-9]+)-([0-9]+))?\s*", region).groups()
        found.setdefault(chromosome, []).append((int(first), int(last)) if first else (None, None))
    return found


def sample_name(lines: Iterable[bytes]) -> str | None:
    """The sample that the header at the top of ``lines`` names."""
    for line in lines:
        if line.startswith(b"#CHROM"):
            names = line.decode("utf-8", "replace").rstrip("\r\n").split("\t")
            if len(names) > 10:
                raise ValueError("a VCF file names more than one sample; split it per sample first")
            return names[9] if len(names) == 10 else None
        if not line.startswith(b"#"):
            return None
    return None


def batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), ARROW.types)], schema=ARROW)


class VcfReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str]):
        if "path" not in options:
            raise ValueError("no VCF path given")
        self.path, self.split_bytes = options["path"], int(options.get("splitbytes", SPLIT_BYTES))
        self.regions = regions(options["regions"]) if options.get("regions") else None

    def partitions(self) -> list[Share]:
        system, name = file_system(self.path)
        found = system.get_file_info(name)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.type == fs.FileType.File else [
            f for f in system.get_file_info(fs.FileSelector(name, recursive=True)) if f.is_file and f.path.endswith((".vcf", ".vcf.gz"))]
        shares: list[Share] = []
        room = 0  # bytes that the last share can still take
        for file in files:
            step = file.size if file.path.endswith(".gz") else self.split_bytes
            for at in range(0, file.size, max(step, 1)):
                size = min(step, file.size - at)
                if size > room:
                    shares.append(Share([]))
                    room = self.split_bytes
                shares[-1].splits.append(Split(file.path, at, None if file.path.endswith(".gz") else at + step))
                room -= size
        return shares

    def wanted(self, chromosome: str, place: int | None) -> bool:
        if self.regions is None:
            return True
        return any(first is None or (place is not None and first <= place <= last) for first, last in self.regions.get(chromosome, ()))

    def read(self, share: Share | None) -> Iterator[pa.RecordBatch]:
        for split in share.splits if share else []:  # none for a folder without VCF files
            yield from self.records(split)

    def records(self, split: Split) -> Iterator[pa.RecordBatch]:
        system = file_system(self.path)[0]

        def opened() -> io.BufferedReader:
            return io.BufferedReader(system.open_input_stream(split.path) if split.end is None else system.open_input_file(split.path), 1 << 20)
        with opened() as top:
            sample = sample_name(top)
        rows: list[tuple] = []
        with opened() as lines:
            at = split.start
            if at:  # a line that begins before the split belongs to the one before, also if it ends here
                lines.seek(at - 1)
                at += len(lines.readline()) - 1
            for line in lines:
                if split.end is not None and at >= split.end:
                    break
                start, at = at, at + len(line)
                if line.startswith(b"#") or not line.strip(b"\r\n"):
                    continue
                fields = line.decode("utf-8", "replace").rstrip("\r\n").split("\t")[:len(FIELDS)]
                fields += [None] * (len(FIELDS) - len(fields))
                fields[1] = position(fields[1])
                if self.wanted(fields[0], fields[1]):
                    rows.append((split.path, start, sample, *fields))
                if len(rows) == BATCH:
                    yield batch(rows)
                    rows = []
        if rows:
            yield batch(rows)


class VcfSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "vcf"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> VcfReader:
        return VcfReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes ``format("vcf")`` known to the session."""
    spark.dataSource.register(VcfSource)


def flatten_fields(records: DataFrame) -> DataFrame:
    """(path, line_start, sample, 20 flat columns) of rows of the format."""
    flat = flat_columns(lambda i: F.col(FIELDS[i]))
    return records.select("path", "line_start", "sample", *[value.alias(name) for name, value in flat.items()])


def read_calls(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, regions: str = "") -> DataFrame:
    """The flat call table of a VCF file or a folder of them, or of some regions only."""
    register(spark)
    return flatten_fields(spark.read.format("vcf").option("splitBytes", split_bytes).option("regions", regions).load(path))
