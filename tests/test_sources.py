"""Readers on small hand-built text: VCF records, submitter reports, numbered lines, call files."""

from __future__ import annotations

import os
from cohortlens.sources.reports import parse_submitter_reports

# A made-up single-sample VCF for the test.
VCF = [
    "##fileformat=VCFv4.2",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
    "chr1\t100\t.\tC\tT\t50\t.\tSNPEFF_GENE_ID=G1;CLNSIG=Benign;CLNSIG=Other;HOM;set=FreeBayes\tGT:AD:DP\t0/1:3,4:7",
    "chr1\t200\trs1;77\tA\tC,G\t50\tLowQual;LowDP\tVARTYPE=SNP;CLNSIG=\tGT:AD:DP:RO\t1|2:1,2,3",
    "chr2\t300\t-\tG\tA\t50\tPASS\tset\tGT:AD\t./.:.",
    "",
]


def _lines(spark, rows, path):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(rows)], "path string, line_no long, line string")


# Made-up submitter report for the test: the older classification header, a '#' inside a record.
REPORT = [
    "##ClinVar report",
    "##Organization: Test",
    "##Date: 2023-11-25",
    "#VariationID    description",
    "#VariationID\tSCV\tYour_variant_description_HGVS\tClinical_significance\tDate_last_evaluated\tStatus\tInfo",
    "11\tSCV1\tNM_1.1:c.1A>T\tBenign\t10/13/23\tcurrent\tsee note #3",
    "12\tSCV2\t\tLikely benign\t\tflagged\t",
]


def test_submitter_report(spark):
    rows = parse_submitter_reports(_lines(spark, REPORT, "/r/SUB99_submitter_report_B.txt")).orderBy("line_no").collect()
    assert len(rows) == 2
    first, second = rows
    assert (first.submission_id, str(first.report_date), first.classification, first.Info, str(first.Date_last_evaluated)) \
        == ("SUB99", "2023-11-25", "Benign", "see note #3", "2023-10-13")
    assert (second.Your_variant_description_HGVS, second.Info, second.Date_last_evaluated, second.VariationID) == \
        (None, None, None, "12")


def test_report_with_new_header(spark):
    new = [line.replace("Clinical_significance", "Germline_classification") for line in REPORT]
    rows = parse_submitter_reports(_lines(spark, new, "/r/SUB7_x.txt")).orderBy("line_no").collect()
    assert [r.classification for r in rows] == ["Benign", "Likely benign"]


def test_spread_only_when_narrow(spark):
    from cohortlens.operators.broadcast import spread
    narrow = spark.range(10).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4) is wide
