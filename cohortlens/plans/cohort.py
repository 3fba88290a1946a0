"""Cohort frequency: the variants seen with good quality in a share of a cohort.

A cohort is the set of panel designs sharing a vendor, a year and a
laboratory (compared lower-cased, spaces kept).  Its calls are the
``calidades`` rows whose (run, design) pair is a registered run of one of its
designs.  For each cohort:

* ``d`` - distinct registered patients with any call in the cohort, counted
  before the quality filter;
* ``n`` - per variant key, distinct patients (registered or not) with a
  good-quality call; a patient seen in two runs counts once;
* ``frecuencia`` - ``100 n / d`` rounded to two places, then to a whole
  number, both half up; in integers: ``((20000 n + d) div (2 d) + 50) div 100``.

Variants at or above the threshold are annotated with their type, gene and
ClinVar record (inner joins: a variant lacking either disappears; one with
two ClinVar rows appears twice).

Plan shape: designs and runs are tiny and are broadcast (behind a size
check); calls are filtered by a semi join against them.  Distinct patients
per key are found with a two-level aggregation: first (cohort, key, patient)
pairs, pre-aggregated in every task, then counts per (cohort, key); a hot
variant carried by most patients is spread over the first shuffle by
patient.  Annotation joins happen after the threshold, on the few survivors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.broadcast import bounded_broadcast
from cohortlens.operators.filters import quality_calls
from cohortlens.plans.ingest import DASH_CLINVAR_ID, NO_CLINVAR_ID, save_stage
from cohortlens.schemas import VK
from cohortlens.session import work_dir

# A table of variants, or what builds one for a table of variant keys.
Variants = DataFrame | Callable[[DataFrame], DataFrame]

PLACEHOLDER_PARTS = 64

COHORT = ["empresa", "anio", "laboratorio"]
FREQUENCY_COLUMNS = VK + ["tipo", "gen", "id_clinvar", "CLNHGVS", "cantidad_pacientes", "frecuencia", "CLNSIG"]


def cohort_of_designs(diseno: DataFrame) -> DataFrame:
    """(id_diseno, empresa, anio, laboratorio): the cohort of every design with all three set."""
    return diseno.select(
        "id_diseno",
        F.lower(F.col("empresa")).alias("empresa"),
        F.col("anio").cast("int").alias("anio"),
        F.lower(F.col("laboratorio")).alias("laboratorio"),
    ).filter(F.col("empresa").isNotNull() & F.col("anio").isNotNull() & F.col("laboratorio").isNotNull())


def select_cohort(cohorts: DataFrame, empresa: str, anio: int, laboratorio: str) -> DataFrame:
    """The designs of one cohort, parameters compared lower-cased."""
    return cohorts.filter(
        (F.col("empresa") == empresa.lower()) & (F.col("anio") == anio) & (F.col("laboratorio") == laboratorio.lower())
    )


def cohort_runs(corrida: DataFrame, cohort_designs: DataFrame) -> DataFrame:
    """(id_corrida, id_diseno, cohort...): registered runs of the cohort designs, once each.

    Designs come from the panel manifest, one row per panel design: a small
    table by nature, broadcast to the run register.
    """
    runs = corrida.select("id_corrida", "id_diseno").distinct()
    return runs.join(F.broadcast(cohort_designs), "id_diseno")


def cohort_calls(calidades: DataFrame, corrida: DataFrame, cohort_designs: DataFrame,
                 keep_cohort: bool = True) -> DataFrame:
    """``calidades`` rows of the cohorts' runs and designs, each as often as it occurs.

    A run registered with two designs contributes only the calls of the
    cohort design; repeated run rows do not repeat calls.  The cohort runs
    are broadcast when the run register is small enough (it bounds them);
    otherwise the calls join them by shuffle.
    """
    runs = cohort_runs(corrida, cohort_designs)
    if not keep_cohort:
        runs = runs.select("id_corrida", "id_diseno")
        return calidades.join(bounded_broadcast(runs, bounded_by=corrida), ["id_corrida", "id_diseno"], "left_semi")
    return calidades.join(bounded_broadcast(runs, bounded_by=corrida), ["id_corrida", "id_diseno"])


def cohort_sizes(calls: DataFrame, paciente: DataFrame, group: list[str]) -> DataFrame:
    """``d`` per group: distinct registered patients among the calls (before any quality filter)."""
    patients = calls.select(*group, "id_genomica").distinct()
    registered = paciente.select("id_genomica").distinct()
    return patients.join(registered, "id_genomica", "left_semi").groupBy(*group).agg(F.count("*").alias("d"))


def carrier_counts(calls: DataFrame, group: list[str]) -> DataFrame:
    """``cantidad_pacientes`` per group and variant key: distinct patients among the calls."""
    pairs = calls.select(*group, *VK, "id_genomica").distinct()
    return pairs.groupBy(*group, *VK).agg(F.count("*").alias("cantidad_pacientes"))


def frequency_percent(n: str = "n", d: str = "d") -> Column:
    """``100 n / d`` rounded half up to two places, then to a whole number.

    Integer arithmetic only: ``((20000 n + d) div (2 d) + 50) div 100``, which
    equals the two-step rounding exactly.  ``n`` and ``d`` name long columns.
    """
    return F.expr(f"((20000 * `{n}` + `{d}`) div (2 * `{d}`) + 50) div 100")


def annotate_variants(df: DataFrame, variantes: DataFrame, clinvar: DataFrame) -> DataFrame:
    """Adds type, gene and ClinVar id by variant key, then significance and ClinVar name by id.

    Inner joins: a variant without a ``variantes`` row or without a ``clinvar``
    row disappears; an id with two ``clinvar`` rows gives two rows.  Called
    after the threshold, so the stored lookup tables join only the survivors.
    """
    v = variantes.select(*VK, "tipo", "gen", "id_clinvar")
    c = clinvar.select("id_clinvar", "CLNSIG", "CLNHGVS")
    # Most variants share a placeholder id: its record is repeated for PLACEHOLDER_PARTS parts of them.
    placeholder = F.col("id_clinvar").isin(NO_CLINVAR_ID, DASH_CLINVAR_ID)
    parts = F.when(placeholder, F.sequence(F.lit(0), F.lit(PLACEHOLDER_PARTS - 1))).otherwise(F.array(F.lit(0)))
    part = F.when(placeholder, F.pmod(F.hash(*VK), F.lit(PLACEHOLDER_PARTS))).otherwise(0)
    return (df.join(v, VK).withColumn("_part", part)
            .join(c.withColumn("_part", F.explode(parts)), ["id_clinvar", "_part"]).drop("_part"))


def cohort_frequency(calidades: DataFrame, corrida: DataFrame, paciente: DataFrame, variantes: Variants,
                     clinvar: DataFrame, cohort_designs: DataFrame, min_dp: int = 50, min_alt: int = 25,
                     min_pct: int = 20) -> DataFrame:
    """Common good-quality variants of every cohort in ``cohort_designs``.

    ``cohort_designs`` maps ``id_diseno`` to its cohort (``cohort_of_designs``,
    possibly filtered).  Returns the cohort columns, then ``FREQUENCY_COLUMNS``.
    Each cohort has its own ``d`` and ``n``; a cohort without registered
    patients gives no rows.

    ``variantes`` is a table, or a function that builds it for given variant
    keys: then the common variants are found and saved first, and the type and
    gene of no other variant are looked for.
    """
    calls = cohort_calls(calidades, corrida, cohort_designs)
    sizes = cohort_sizes(calls, paciente, COHORT)
    counts = carrier_counts(quality_calls(calls, min_dp, min_alt), COHORT)
    # One size per cohort, and cohorts are at most the designs: broadcast.
    freq = counts.join(F.broadcast(sizes), COHORT).withColumn("frecuencia", frequency_percent("cantidad_pacientes", "d"))
    common = freq.filter(F.col("frecuencia") >= min_pct).drop("d")
    if callable(variantes):
        common = save_stage(common, work_dir(calidades.sparkSession, "common_variants"))
        variantes = variantes(common.select(*VK).distinct())
    return annotate_variants(common, variantes, clinvar).select(*COHORT, *FREQUENCY_COLUMNS)


def population_frequency(calidades: DataFrame, corrida: DataFrame, diseno: DataFrame, paciente: DataFrame,
                         variantes: Variants, clinvar: DataFrame, empresa: str, anio: int, laboratorio: str,
                         min_dp: int = 50, min_alt: int = 25, min_pct: int = 20) -> DataFrame:
    """Variants seen with good quality in at least ``min_pct``% of one cohort's registered patients."""
    designs = select_cohort(cohort_of_designs(diseno), empresa, anio, laboratorio)
    result = cohort_frequency(calidades, corrida, paciente, variantes, clinvar, designs, min_dp, min_alt, min_pct)
    return result.select(*FREQUENCY_COLUMNS)


def cohort_frequency_all(calidades: DataFrame, corrida: DataFrame, diseno: DataFrame, paciente: DataFrame,
                         variantes: Variants, clinvar: DataFrame, min_dp: int = 50, min_alt: int = 25,
                         min_pct: int = 20) -> DataFrame:
    """``population_frequency`` for every cohort at once, with the cohort's (lower-cased) columns first."""
    return cohort_frequency(calidades, corrida, paciente, variantes, clinvar, cohort_of_designs(diseno),
                            min_dp, min_alt, min_pct)


def cohort_summary(calidades: DataFrame, corrida: DataFrame, diseno: DataFrame, paciente: DataFrame) -> DataFrame:
    """Per cohort: its designs, registered patients with any call, and calls (before any quality filter)."""
    designs = cohort_of_designs(diseno)
    cohorts = designs.groupBy(*COHORT).agg(F.count("*").alias("designs"))
    calls = cohort_calls(calidades, corrida, designs)
    per_patient = calls.groupBy(*COHORT, "id_genomica").agg(F.count("*").alias("calls"))
    registered = paciente.select("id_genomica").distinct()
    flagged = per_patient.join(registered.withColumn("registered", F.lit(1)), "id_genomica", "left")
    totals = flagged.groupBy(*COHORT).agg(
        F.count("registered").alias("patients"), F.sum("calls").alias("calls")
    )
    out = cohorts.join(totals, COHORT, "left")
    return out.select(
        *COHORT, F.col("designs").cast("long"),
        F.coalesce(F.col("patients"), F.lit(0)).cast("long").alias("patients"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
    )


def design_carrier_counts(calidades: DataFrame, min_dp: int = 50, min_alt: int = 25) -> DataFrame:
    """(id_diseno, variant key, cantidad_pacientes) over the good-quality calls of every design."""
    return carrier_counts(quality_calls(calidades, min_dp, min_alt), ["id_diseno"])


def annotated_carriers(calidades: DataFrame, variantes: DataFrame, clinvar: DataFrame,
                       min_dp: int = 50, min_alt: int = 25) -> DataFrame:
    """Every variant with its design-wide good-quality patient count and ClinVar annotation."""
    counts = design_carrier_counts(calidades, min_dp, min_alt)
    return annotate_variants(counts, variantes, clinvar).select(
        "id_diseno", *VK, "tipo", "gen", "id_clinvar", "CLNSIG", "CLNHGVS", "cantidad_pacientes"
    )


# Sketch size 2 ** 14: a standard error of 0.8%, so 5% is six of them; small counts are exact.
SKETCH_BITS = 14


def approx_carrier_counts(calidades: DataFrame, min_dp: int = 50, min_alt: int = 25,
                          sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct patients per (design, variant key) over good-quality calls.

    One aggregation with a sketch per key: no (key, patient) shuffle, and a
    hot variant costs one sketch per task.  A sketch lists its patients until
    they are many, so it stays small for the many rare variants.
    """
    quality = quality_calls(calidades, min_dp, min_alt)
    return quality.groupBy("id_diseno", *VK).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_genomica", F.lit(sketch_bits))).cast("double").alias("carriers")
    )


def write_frequency_export(result: DataFrame, path: str) -> None:
    """The frequency result as the tab-separated export the naming step reads.

    Header line, columns as in ``FREQUENCY_COLUMNS``, ``NA`` for null, rows by
    patient count (descending) then variant key.  The rows are the variants
    carried by at least ``min_pct`` of one cohort, a number bounded by how
    many variants one patient carries, so one ordered file is written.
    """
    from cohortlens.sources.delimited import write_delimited
    order = [F.desc("cantidad_pacientes"), *[F.asc(k) for k in VK]]
    write_delimited(result.select(*FREQUENCY_COLUMNS), path, sep="\t", null_value="NA", single_file_order=order)


def read_frequency_export(spark, path: str) -> DataFrame:
    """An export written by ``write_frequency_export``, ``NA`` read as null."""
    from pyspark.sql import types as T
    from cohortlens.sources.delimited import read_delimited
    types = {"posicion": T.IntegerType(), "cantidad_pacientes": T.LongType(), "frecuencia": T.LongType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in FREQUENCY_COLUMNS])
    return read_delimited(spark, path, schema, sep="\t", null_value="NA")
