"""How certain a variant's frequency in a cohort is.

With few patients a variant can pass or miss a threshold by chance: 3 carriers
among 10 patients are 30%, but a true share of 7% isn't ruled out.  The exact
binomial bounds tell which shares are: at the lower bound as many carriers or
more would be seen with a small probability, at the upper bound as many or fewer.
"""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.broadcast import bounded_broadcast
from cohortlens.operators.filters import quality_calls
from cohortlens.plans.cohort import COHORT, carrier_counts, cohort_calls, cohort_of_designs, cohort_sizes
from cohortlens.plans.ingest import save_stage
from cohortlens.schemas import VK
from cohortlens.session import work_dir

STEPS = 100  # far more than are needed: each settles a bit, and soon several


def at_least(n: np.ndarray, d: np.ndarray, share: np.ndarray, log_choices: np.ndarray) -> np.ndarray:
    """Probability of ``n`` or more of ``d`` at a true ``share`` of at most ``n / d``; ``log_choices`` is ln(d choose n).

    The probabilities of n, n + 1, ... are summed as a continued fraction, whose
    terms needed grow with the square root of ``d`` at most.
    """
    b = d - n + 1
    c, e = np.ones_like(share), 1 / (1 - (n + b) * share / (n + 1))
    total, m = e.copy(), 0
    while True:
        m += 1
        for term in (m * (b - m) * share / ((n + 2 * m - 1) * (n + 2 * m)), -(n + m) * (n + b + m) * share / ((n + 2 * m) * (n + 2 * m + 1))):
            e, c = 1 / (1 + term * e), 1 + term / c
            total *= e * c
        if np.all(np.abs(e * c - 1) < 1e-14):
            return np.exp(log_choices + n * np.log(share) + b * np.log1p(-share)) * total


def lowest_share(n: np.ndarray, d: np.ndarray, tail: float) -> np.ndarray:
    """The share at which ``n`` or more of ``d`` have probability ``tail``; 0 if ``n`` is 0.

    Newton's method on the logarithm, kept within an interval that is halved where it would leave it.
    """
    found, some = np.zeros(len(n)), n > 0
    n, d = n[some].astype(float), d[some].astype(float)
    if len(n):
        logs = np.array([lgamma(y + 1) - lgamma(x + 1) - lgamma(y - x + 1) for x, y in zip(n, d)])
        low, high = np.zeros(len(n)), n / d
        share = (n + 2 - 2 * np.sqrt(n * (d - n) / d + 1)) / (d + 4)  # close by: two standard deviations below
        for _ in range(STEPS):
            chance = at_least(n, d, share, logs)
            above = chance > tail
            low, high = np.where(above, low, share), np.where(above, share, high)
            slope = np.exp(logs + np.log(n) + (n - 1) * np.log(share) + (d - n) * np.log1p(-share))
            with np.errstate(all="ignore"):
                new = share - np.log(chance / tail) * chance / slope
            new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
            done = np.all(np.abs(new - share) <= 1e-13 * share)
            share = new
            if done:
                break
        found[some] = share
    return found


def add_bounds(counts: DataFrame, n: str, d: str, confidence: float = 0.95) -> DataFrame:
    """``counts`` with the columns ``low`` and ``high``: the two-sided bounds of the true share of ``n`` among ``d``.

    They are worked out once for each distinct pair of numbers.
    """
    tail = (1 - confidence) / 2

    @F.pandas_udf("low double, high double")
    def bounds_of(n: pd.Series, d: pd.Series) -> pd.DataFrame:
        n, d = n.to_numpy(), d.to_numpy()
        # As many or fewer carriers are as many or more patients without the variant.
        return pd.DataFrame({"low": lowest_share(n, d, tail), "high": 1 - lowest_share(d - n, d, tail)})

    pairs = counts.select(F.col(n).cast("long").alias("_n"), F.col(d).cast("long").alias("_d")).distinct()
    # Pairs are few bytes but much work: a given number of parts keeps them from being put into one task.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = pairs.repartition(parts).withColumn("_bounds", bounds_of("_n", "_d")).select("_n", "_d", "_bounds.low", "_bounds.high")
    return counts.join(bounded_broadcast(bounds, bounded_by=pairs), (counts[n] == bounds["_n"]) & (counts[d] == bounds["_d"])).drop("_n", "_d")


def frequency_certainty(calidades: DataFrame, corrida: DataFrame, diseno: DataFrame, paciente: DataFrame, min_pct: int = 20) -> DataFrame:
    """Registered carriers of every variant in every cohort, the bounds of its true share, and what they say.

    ``verdict`` is common if even the lower bound reaches ``min_pct``%, rare if
    not even the upper bound does, and otherwise open.
    """
    calls = cohort_calls(calidades, corrida, cohort_of_designs(diseno)).join(paciente.select("id_genomica").distinct(), "id_genomica", "left_semi")
    sizes = cohort_sizes(calls, paciente, COHORT).withColumnRenamed("d", "pacientes_cohorte")
    counts = carrier_counts(quality_calls(calls), COHORT).withColumnRenamed("cantidad_pacientes", "portadores")
    share = min_pct / 100
    verdict = F.when(F.col("low") >= share, "common").when(F.col("high") < share, "rare").otherwise("open")
    # Counted once, though read for its pairs of numbers and for its rows.
    counted = save_stage(counts.join(F.broadcast(sizes), COHORT), work_dir(calidades.sparkSession, "carriers"))
    bounded = add_bounds(counted, "portadores", "pacientes_cohorte")
    return bounded.select(*COHORT, *VK, "portadores", "pacientes_cohorte", "low", "high", verdict.alias("verdict"))
