"""The VCF data source against the flattening of VCF lines."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from cohortlens.sources.vcf_format import read_calls, register
from helpers import diff_rows

# Made up for the test: a windows line end, missing fields, a blank line, a position that is no number, no line end at the bottom.
TEXT = """##fileformat=VCFv4.2
#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tPaciente ñ
1\t100\t.\tC\tT\t9\t.\tDP=7;DP=8\tGT:AD:DP\t0/1:3,4:7
1\t200\trs1\tC\tT,G\t9\ta;b\t.\tGT\t1|2\r
2\t150\t.\tG\tA\t9\tPASS

X\tunknown\t.\tG\tA\t9\tPASS\tDP=\tGT:DP\t./.
2\t250\t.\tA\tAC\t9\tPASS\tDP=1\tGT:DP\t1/1"""


@pytest.fixture
def folder(scratch):
    os.makedirs(f"{scratch}/in/run 1")
    with open(f"{scratch}/in/run 1/a.vcf", "w", newline="") as out:
        out.write(TEXT)
    with open(f"{scratch}/in/b.vcf", "w", newline="") as out:
        out.write(TEXT.replace("Paciente ñ", "B").replace("100", "101"))
    with open(f"{scratch}/in/notes.txt", "w") as out:
        out.write("no VCF file")
    return f"{scratch}/in"


def test_lines_keep_their_place(spark, folder):
    raw = TEXT.encode()
    for row in read_calls(spark, f"{folder}/run 1/a.vcf", 50).collect():
        assert raw[row.line_start:].startswith(f"{row.CHROM}\t".encode()) and raw[row.line_start - 1:row.line_start] == b"\n"


def test_regions_and_filters(spark, folder):
    calls = read_calls(spark, folder)
    every = calls.collect()
    for text, holds in (("1:101-200", lambda r: r.CHROM == "1" and 101 <= r.POS <= 200), ("X", lambda r: r.CHROM == "X"),
                        ("2:1-150, 1:200-200", lambda r: (r.CHROM, r.POS) in (("2", 150), ("1", 200)))):
        expected = [r for r in every if holds(r)]
        assert expected and not diff_rows(read_calls(spark, folder, regions=text).collect(), expected)
    # One DataFrame, filtered in different ways.
    assert calls.filter("CHROM IN ('2', 'X')").count() == 6
    assert calls.filter("POS < 150 OR CHROM = 'X'").count() == 4
    assert calls.count() == 10


def test_compressed_files(spark, scratch):
    half = TEXT.index("1\t200")
    with open(f"{scratch}/c.vcf.gz", "wb") as out:  # in two blocks, as block compression writes them
        out.write(gzip.compress(TEXT[:half].encode()) + gzip.compress(TEXT[half:].encode()))
    with open(f"{scratch}/c.vcf", "w", newline="") as out:
        out.write(TEXT)
    both = [read_calls(spark, f"{scratch}/{name}", 60).drop("path").collect() for name in ("c.vcf.gz", "c.vcf")]
    assert len(both[0]) == 5 and not diff_rows(*both)


def test_odd_files(spark, scratch):
    os.makedirs(f"{scratch}/none")
    assert read_calls(spark, f"{scratch}/none").collect() == []
    with open(f"{scratch}/two.vcf", "w") as out:
        out.write("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tA\tB\n")
    with pytest.raises(Exception, match="more than one sample"):
        read_calls(spark, f"{scratch}/two.vcf").collect()
    register(spark)
    with pytest.raises(Exception, match="absent"):
        spark.read.format("vcf").load(f"{scratch}/absent").collect()
