"""Column rules on small hand-built rows, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import callers, depths, genes, genotype, hgvs, ids, paths
from cohortlens.plans.cohort import frequency_percent


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


# (first allele, second allele) -> code, with REF = "C" and ALT = "T", "G" other.
GENOTYPE_TABLE = {
    ("C", "C"): "0/0", ("C", "T"): "0/1", ("C", "."): None, ("C", "G"): None,
    ("T", "C"): "0/1", ("T", "T"): "1/1", ("T", "."): "./1", ("T", "G"): "./.",
    (".", "C"): None, (".", "T"): "./1", (".", "."): None, (".", "G"): None,
    ("G", "C"): None, ("G", "T"): "./.", ("G", "."): None, ("G", "G"): "./.",
}


def test_genotype_table(spark):
    rows = [(f"{a}/{b}", "C", "T") for a, b in GENOTYPE_TABLE]
    got = _eval(spark, rows, "GT string, REF string, ALT string",
                genotype.encode_genotype(F.col("GT"), F.col("REF"), F.col("ALT")))
    assert got == list(GENOTYPE_TABLE.values())


def test_genotype_filled_phased_and_haploid(spark):
    rows = [("C|.", "C", "T"), ("./C", "C", "T"), ("T", "C", "T"), ("./.", "C", "T"), (None, "C", "T"),
            ("C|T", "C", "T"), ("CG/AC", "CG", "AC"), ("C/T/T", "C", "T")]
    got = _eval(spark, rows, "GT string, REF string, ALT string",
                genotype.encode_genotype_filled(F.col("GT"), F.col("REF"), F.col("ALT")))
    assert got == ["./0", "./0", "./.", "./.", "./.", "0/1", "0/1", "0/1"]


def test_bases_from_indices(spark):
    rows = [("0/1", "C", "T"), ("1|1", "C", "T"), ("./.", "C", "T"), ("1/2", "A", "C,G"), ("1", "A", "G"),
            ("0/3", "A", "C"), (None, "A", "C")]
    got = _eval(spark, rows, "g string, r string, a string",
                genotype.bases_from_indices(F.col("g"), F.col("r"), F.col("a")))
    assert got == ["C/T", "T|T", "./.", "C/G", "G", None, None]


CLINVAR_IDS = {
    ".": None, ".;77": None, "77": "77", "77;-": "77", "rs1": None, "rs1;-": None,
    "rs1;77": "77", "rs1;rs2;77": "77", "rs1;77;88": "88", "77;rs1": None, "77;88": "77;88", "-": "-",
}


def test_clinvar_ids(spark):
    got = _eval(spark, [(k,) for k in CLINVAR_IDS] + [(None,)], "ID string", ids.clinvar_id(F.col("ID")))
    assert got == list(CLINVAR_IDS.values()) + [None]


@pytest.mark.parametrize("row, expected", [
    ({"AD": "3,4", "DP": "9"}, (3, 4, 9)),
    ({"AD": "3,4", "RO": "5", "AO": "6"}, (5, 6, 11)),
    ({"RO": "5", "AO": "6", "NR": "7", "NV": "8"}, (7, 8, 15)),
    ({"AD": "3,4", "NR": "7,7"}, (None, 4, 4)),
    ({"AD": ".", "DP": "12"}, (None, None, 12)),
    ({"AD": "3"}, (3, None, 3)),
    ({}, (None, None, None)),
    ({"DP": "x", "AD": "1,2"}, (1, 2, None)),
])
def test_depths(spark, row, expected):
    cols = ["AD", "RO", "AO", "NR", "NV", "DP"]
    df = spark.createDataFrame([tuple(row.get(c) for c in cols)], ", ".join(f"{c} string" for c in cols))
    c = F.col
    df = df.withColumns({
        "r": depths.reference_depth(c("NR"), c("RO"), c("AD")),
        "a": depths.alternate_depth(c("NV"), c("AO"), c("AD")),
    }).withColumn("t", depths.total_depth(c("DP"), c("r"), c("a")))
    assert tuple(df.select("r", "a", "t").first()) == expected


def test_caller_flags(spark):
    flags = callers.caller_flags(F.col("s"))
    df = spark.createDataFrame([("FreeBayes,Platypus",), ("freebayes",), (None,), ("Strelka2,SamTools",)], "s string")
    got = [r[0] for r in df.select(callers.caller_count(flags)).collect()]
    assert got == [2, 0, 0, 1]


def test_sample_and_run(spark):
    rows = [("/d/design_03/run 1/x/P1_Step9_degvcf_intervar_VariantsToTable_final.txt",),
            ("/d/design_03/run 1/x/P1_VariantsToTable_final.txt",),
            ("C:\\d\\design_12\\R2\\y\\P2_Step9_VariantsToTable_final.txt",),
            ("/d/nodesign/R3/y/P3_degvcf_intervar_VariantsToTable_final.txt",)]
    df = spark.createDataFrame(rows, "path string")
    p = F.col("path")
    got = [tuple(r) for r in df.select(paths.call_file_patient(p), paths.call_file_run(p),
                                       paths.call_file_design(p)).collect()]
    assert got == [("P1", "run 1", 3), ("P1", "run 1", 3), ("P2", "R2", 12), ("P3", "R3", None)]


def test_vcf_path(spark):
    df = spark.createDataFrame([("/vcf/RUN 7/GX01_Step9_degvcf_intervar.vcf",)], "path string")
    r = df.select(paths.vcf_patient(F.col("path")), paths.vcf_run(F.col("path"))).first()
    assert tuple(r) == ("GX01", "RUN 7")


def test_genomic_description(spark):
    rows = [("hg38", "3", 100, "C", "T"), ("hg19", "X", 5, "CA", "C"), ("hg18", "1", 1, "A", "G")]
    df = spark.createDataFrame(rows, "b string, c string, p int, r string, a string")
    got = [r[0] for r in df.select(hgvs.genomic_description(*[F.col(x) for x in "bcpra"])).collect()]
    assert got == ["GRCh38(chr3):g.100C>T", "GRCh37(chrX):g.5CA>C", None]


def test_repair_repeat(spark):
    rows = [("g.100CA12",), ("NC_000003.12:g.16271057C>T",), ("Dummy",), (None,), ("g.1A2_g.30TT4",)]
    got = _eval(spark, rows, "n string", hgvs.repair_hgvs_repeat(F.col("n")))
    assert got == ["g.100CA[12]", "NC_000003.12:g.16271057C>T", "Dummy", None, "g.1A[2]_g.30TT[4]"]


RESPONSES = [
    ('{"normalized_description": "chr1:g.5A>T", "equivalent_descriptions": {"c": []}}', "chr1:g.5A>T"),
    ('{"equivalent_descriptions": {"c": [{"description": "NC_1.1(NM_1.1):c.1A>T", "tag": null},'
     ' {"description": "NC_1.1(NM_2.1):c.5C>T", "tag": {"details": "MANE Select"}}]}}', "NM_2.1:c.5C>T"),
    ('{"equivalent_descriptions": {"c": [{"description": "NC_1.1(NM_3.1):c.9G>A", "tag": null}]}}', "NM_3.1:c.9G>A"),
    ('{}', None),
    ('{"equivalent_descriptions": {}, "errors": [{"code": "ESYNTAX"}]}', None),
    ('{"normalized_description": "", "equivalent_descriptions": {"c": []}}', None),
    ("not json", None),
]


def test_select_hgvs(spark):
    got = _eval(spark, [(r,) for r, _ in RESPONSES], "r string", hgvs.select_hgvs(F.col("r")))
    assert got == [e for _, e in RESPONSES]


def test_clean_gene_symbol(spark):
    rows = [("B-AS1",), ("G1.8",), ("DDX58",), ("Q",), (None,), ("A,B",)]
    got = _eval(spark, rows, "g string", genes.clean_gene_symbol(F.col("g")))
    assert got == [None, "G1", "RIGI", "Q", None, "A,B"]


@pytest.mark.parametrize("n, d, pct", [(19, 96, 20), (18, 96, 19), (39, 200, 20), (31, 159, 20), (2, 3, 67),
                                       (0, 5, 0), (5, 5, 100)])
def test_frequency_rounding(spark, n, d, pct):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(frequency_percent("n", "d")).first()[0] == pct


def test_frequency_matches_two_step_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal
    rows = [(n, d) for d in range(1, 160) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = {(r.n, r.d): r.f for r in df.select("n", "d", frequency_percent("n", "d").alias("f")).collect()}
    for n, d in rows:
        two = (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == int(two.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def _code_by_rule(gt, ref, alt):
    """The genotype rule written out plainly, to check the column expression against."""
    parts = gt.split("/") if "/" in gt else gt.split("|")
    if len(parts) < 2:
        return None
    a1, a2 = parts[0], parts[1]

    def kind(a):
        return "R" if a == ref else "A" if a == alt else "D" if a == "." else "O"

    pair = {kind(a1), kind(a2)} if kind(a1) != kind(a2) else {kind(a1)}
    k1, k2 = kind(a1), kind(a2)
    if k1 == k2 == "R":
        return "0/0"
    if pair == {"R", "A"}:
        return "0/1"
    if k1 == k2 == "A":
        return "1/1"
    if pair == {"A", "D"}:
        return "./1"
    if pair in ({"A", "O"}, {"O"}):
        return "./."
    return None


def test_genotype_matches_plain_rule(spark):
    import itertools
    alleles = ["C", "T", ".", "G", "CT", ""]
    rows = []
    for a1, a2, sep in itertools.product(alleles, alleles, ["/", "|"]):
        rows.append((f"{a1}{sep}{a2}", "C", "T"))
    rows += [("C", "C", "T"), ("C/T/G", "C", "T"), ("T|.|C", "C", "T")]
    df = spark.createDataFrame(rows, "GT string, REF string, ALT string")
    got = [r[0] for r in df.select(genotype.encode_genotype(F.col("GT"), F.col("REF"), F.col("ALT"))).collect()]
    assert got == [_code_by_rule(*r) for r in rows]


def _clinvar_id_by_rule(value):
    """The ClinVar id rules written out with Python's own regular expressions."""
    import re
    if value is None or "." in value:
        return None
    stripped = re.sub("rs.+;", "", value.replace(";-", ""))
    return None if re.search("rs.+", stripped) else stripped


def test_clinvar_ids_match_plain_rule(spark):
    import itertools
    pieces = ["rs1", "77", "-", ".", "rs22", "8", ""]
    values = sorted({";".join(p) for n in (1, 2, 3) for p in itertools.product(pieces, repeat=n)})
    df = spark.createDataFrame([(v,) for v in values], "ID string")
    got = [r[0] for r in df.select(ids.clinvar_id(F.col("ID"))).collect()]
    assert got == [_clinvar_id_by_rule(v) for v in values]
