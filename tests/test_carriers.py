"""Carrier counts from the index, split alleles, certain frequencies, growing estimates, doubled patients and mistyped ids."""

from __future__ import annotations

import itertools
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.similar_ids import similar_ids
from cohortlens.plans import alleles, findings_sql, ingest
from cohortlens.plans.certainty import add_bounds, lowest_share
from cohortlens.plans.duplicates import alike_patients
from cohortlens.schemas import CALL_FILE_COLUMNS, VK, columns
from helpers import data_dir, diff_rows, duck_with_views, sql_rows

CALLS = "id_genomica string, id_corrida string, id_diseno int, ref_build string, cromosoma string, posicion int, referencia string, alternativo string, GT string, DP int, reads_alt int, filter string"


def calls_of(spark, rows: list[tuple]):
    """Good-quality calls from (patient, run, design, position, genotype)."""
    return spark.createDataFrame([(p, r, d, "hg38", "1", at, "A", "T", gt, 90, 40, "PASS") for p, r, d, at, gt in rows], CALLS)


def test_alleles_get_their_own_depths_and_key(spark):
    def site(**fields):
        return tuple({"path": "f", "line_no": 1, "id_genomica": "p", "id_corrida": "r", "id_diseno": 1, "CHROM": "chr1", "POS": 100}.get(c, fields.get(c)) for c in ingest.STAGE_ONE_COLUMNS)

    schema = ", ".join(f"`{c}` {'int' if c in ('POS', 'id_diseno') else 'long' if c == 'line_no' else 'string'}" for c in ingest.STAGE_ONE_COLUMNS)
    assert set(CALL_FILE_COLUMNS) < set(ingest.STAGE_ONE_COLUMNS)
    sites = spark.createDataFrame([
        site(REF="CAA", ALT="CA,C,TAA", GT="CA/TAA", AD="5,10,20,30", FILTER="PASS"),
        site(REF="A", ALT="T,*,T,.,A,", GT="T|T", NR="4,5,6,7,8,9", NV="1,2,3,4,5,6", FILTER="PASS"),
        site(REF="GTC", ALT="GAC", GT="GTC/GAC", AD="1,2", FILTER="PASS"),
    ], schema)
    got = ingest.quality_table(ingest.clean_calls(alleles.split_alleles(sites)))
    rows = sorted((r.posicion, r.referencia, r.alternativo, r.GT, r.reads_ref, r.reads_alt) for r in got.collect())
    assert rows == [(100, "A", "T", "1/1", 4, 1), (100, "C", "T", "./1", 5, 30), (100, "CA", "C", "./1", 5, 10), (100, "CAA", "C", "./.", 5, 20),
                    (100, "GTC", "GAC", "0/1", 1, 2)]


def tail(n: int, d: int, p: float) -> float:
    """Probability of n or more among d."""
    return math.fsum(math.comb(d, i) * p**i * (1 - p) ** (d - i) for i in range(n, d + 1))


def test_bounds_match_binomial_tails(spark):
    pairs = [(n, d) for d in (1, 2, 10, 57, 200) for n in range(d + 1)]
    got = add_bounds(spark.createDataFrame(pairs, "n long, d long"), "n", "d").collect()
    assert len(got) == len(pairs)
    for r in got:
        assert r.low == 0 if r.n == 0 else tail(r.n, r.d, r.low) == pytest.approx(0.025, rel=1e-6)
        assert r.high == 1 if r.n == r.d else 1 - tail(r.n + 1, r.d, r.high) == pytest.approx(0.025, rel=1e-6)
    known = next(r for r in got if (r.n, r.d) == (3, 10))
    assert (round(known.low, 5), round(known.high, 5)) == (0.06674, 0.65245)


def test_bounds_of_large_cohorts_take_little_time():
    n = np.array([1, 300, 60_000, 299_999, 300_000])
    began = time.process_time()
    low = lowest_share(n, np.full(5, 300_000), 0.025)
    assert time.process_time() - began < 10
    assert low[0] == pytest.approx(1 - 0.975 ** (1 / 300_000)) and low[-1] == pytest.approx(0.025 ** (1 / 300_000))
    # Two standard deviations below the share seen, as for a normal distribution.
    assert low[2] == pytest.approx(0.2 - 1.96 * math.sqrt(0.16 / 300_000), abs=1e-5) and np.all(np.diff(low) > 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_certainty_counts_registered_carriers(spark, scale):
    got = jobs.frequency_certainty(spark, data_dir(scale)).collect()
    names = ["empresa", "anio", "laboratorio", *VK, "portadores", "pacientes_cohorte"]
    assert not diff_rows([tuple(r[n] for n in names) for r in got], sql_rows(duck_with_views(data_dir(scale)), findings_sql.REGISTERED_CARRIERS_SQL, names))
    assert all(r.low <= r.portadores / r.pacientes_cohorte <= r.high for r in got)
    assert all(r.verdict == ("common" if r.low >= 0.2 else "rare" if r.high < 0.2 else "open") for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimates_follow_the_exact_counts(spark, scale):
    df = jobs.carrier_growth_estimates(spark, data_dir(scale))
    exact = {r[:-1]: r[-1] for r in sql_rows(duck_with_views(data_dir(scale)), findings_sql.CARRIER_GROWTH_SQL, df.columns)}
    got = {tuple(r)[:-1]: r.carriers for r in df.collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_doubled_patients_match_all_pairs(spark):
    rng = random.Random(4)
    common = [(at, "0/1") for at in range(60)]
    profiles = {}
    for i in range(30):
        own = rng.sample(common, 40) + [(rng.randint(100, 10**6), "1/1") for _ in range(rng.choice([0, 3, 60]))]
        profiles[f"p{i:02}"] = set(own)
        profiles[f"q{i:02}"] = set(rng.sample(own, round(len(own) * rng.uniform(0.75, 1)))) | {(7 * 10**6 + i, "0/1")}
    profiles["few"] = profiles["few2"] = set(common[:19])
    rows = [(p, f"r{rng.randint(1, 2)}", 1, at, gt) for p, own in profiles.items() for at, gt in own]
    want = set()
    for a, b in itertools.combinations(sorted(profiles), 2):
        shared, either = len(profiles[a] & profiles[b]), len(profiles[a] | profiles[b])
        if min(len(profiles[a]), len(profiles[b])) >= 20 and 100 * shared >= 80 * either:
            want.add((a, b, shared, shared / either))
    assert len(want) > 10 and {tuple(r) for r in alike_patients(calls_of(spark, rows + rows[:50])).collect()} == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j, row=row, x=x: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_similar_ids_match_all_pairs(spark):
    rng = random.Random(2)
    ids = {"", "a", "ñ", "é1"} | {"".join(rng.choices("ab1é", k=rng.randint(1, 7))) for _ in range(120)}
    left, right = (sorted(x for x in ids if rng.random() < 0.6) for _ in range(2))
    got = similar_ids(spark.createDataFrame([(x,) for x in left], "orphan string"), spark.createDataFrame([(x,) for x in [*right, right[0], None]], "suggestion string"))
    want = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}
    assert sorted(map(tuple, got.collect())) == sorted(want)
