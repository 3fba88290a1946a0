"""What a newly sequenced patient's VCF shows, before it counts in any cohort.

``virtual_panel_calls`` applies every panel design to a VCF, whatever panel
or exome the sample was sequenced with.  ``rare_variant_shortlist`` keeps the
good-quality variants that few other patients of the hospital carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.broadcast import bounded_broadcast
from cohortlens.operators.filters import quality_calls
from cohortlens.plans import ingest
from cohortlens.plans.coverage import BIN, design_regions
from cohortlens.schemas import VK

BENIGN = ("Benign", "Likely_benign", "Benign/Likely_benign")


def virtual_panel_calls(flat: DataFrame, manifest: DataFrame, regions: DataFrame) -> DataFrame:
    """The rows of ``flat`` (flat VCF records) that share a base with a region of a design, once for each such design.

    A record covers as many bases as its REF has letters.  Filters and the
    number of alternate alleles play no part.
    """
    last = F.col("POS") + F.length("REF") - 1
    placed = (flat.filter((F.col("POS") >= 0) & (F.length("REF") > 0))
              .withColumn("_chromosome", F.replace("CHROM", F.lit("chr"), F.lit("")))
              .withColumn("_bin", F.explode(F.sequence(F.floor(F.col("POS") / BIN), F.floor(last / BIN)))))
    covering = bounded_broadcast(design_regions(manifest, regions), max_rows=1_000_000)
    shared = ((F.col("_chromosome") == F.col("chromosome")) & (F.col("_bin") == F.col("bin")) & (F.col("POS") <= F.col("end")) & (last > F.col("start")))
    found = placed.join(covering, shared).withColumn("id_diseno", F.col("design").cast("int"))
    return found.select("id_diseno", *flat.columns).dropDuplicates(["id_diseno", "path", "line_no"])


def new_variants(stage_two: DataFrame, ref_build: str = ingest.DEFAULT_REF_BUILD) -> DataFrame:
    """(patient, variant key, gen, CLNSIG, homozygous): what the patients' good-quality calls show, however often.

    Gene and significance are those of the first call; empty text is null.
    """
    c = F.col
    calls = quality_calls(ingest.quality_table(stage_two, ref_build, keep_origin=True, also=["SNPEFF_GENE_ID", "CLNSIG"])).filter(c("GT").contains("1"))
    place = F.struct("path", "line_no")
    return calls.groupBy("id_genomica", *VK).agg(
        F.nullif(F.min_by("SNPEFF_GENE_ID", place), F.lit("")).alias("gen"), F.nullif(F.min_by("CLNSIG", place), F.lit("")).alias("CLNSIG"),
        F.max(F.coalesce(c("GT") == "1/1", F.lit(False))).alias("homozygous"))


def rare_variant_shortlist(stage_two: DataFrame, calidades: DataFrame, percent: int = 1, benign: Sequence[str] = BENIGN) -> DataFrame:
    """The variants of new patients that no or under ``percent`` % of the hospital's other patients carry, known benign ones left out.

    ``stage_two`` has the new patients' cleaned calls, ``calidades`` those of
    the hospital.  A patient who is in both isn't counted among the others.
    ``same_gene`` counts the patient's rows of the gene, so two heterozygous
    variants in one gene stand out; it is null without a gene.
    """
    c = F.col
    new = new_variants(stage_two).filter(~F.coalesce(c("CLNSIG").isin(*benign), F.lit(False)))
    # Carriers are looked up for the new variants only; each is counted once, however often it was called.
    carriers = (quality_calls(calidades).select(*VK, "id_genomica").filter(c("id_genomica").isNotNull())
                .join(new.select(*VK).distinct(), VK, "left_semi").distinct())
    counts = carriers.groupBy(*VK).agg(F.count("*").alias("_carriers"))
    known = calidades.select("id_genomica").filter(c("id_genomica").isNotNull()).distinct()
    own = carriers.withColumn("_carrier", F.lit(1))
    total = known.agg(F.count("*").alias("_patients"))
    counted = (new.join(counts, VK, "left").join(own, ["id_genomica", *VK], "left")
               .join(known.withColumn("_known", F.lit(1)), "id_genomica", "left").join(F.broadcast(total))
               .withColumn("cantidad_pacientes", F.coalesce("_carriers", F.lit(0)) - F.coalesce("_carrier", F.lit(0)))
               .withColumn("otros_pacientes", c("_patients") - F.coalesce("_known", F.lit(0))))
    rare = counted.filter((c("cantidad_pacientes") == 0) | (100 * c("cantidad_pacientes") < percent * c("otros_pacientes")))
    same_gene = F.when(c("gen").isNotNull(), F.count("*").over(Window.partitionBy("id_genomica", "gen")))
    return rare.select("id_genomica", *VK, "gen", "CLNSIG", "homozygous", "cantidad_pacientes", "otros_pacientes", same_gene.alias("same_gene"))
