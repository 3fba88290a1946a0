"""ClinVar ids out of VCF ID fields.

The annotated ID field mixes dbSNP ids (``rs...``), ClinVar variation ids and
placeholders: ``rs1;77``, ``77;-``, ``.``, ``-``.  The rules, in order:

1. a value containing ``.`` has no id (null);
2. every ``;-`` is removed;
3. the stretch from the first ``rs`` to the last ``;`` after it is removed;
4. a value still holding ``rs`` and at least one more character is null.

So ``rs1;rs2;77`` gives ``77``, ``rs1;77;88`` gives ``88``, ``77;rs1`` gives
null and the placeholder ``-`` stays ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clinvar_id(vcf_id: Column) -> Column:
    """The rules above; a value without ``rs`` or ``;-`` (the common case) skips the patterns."""
    stripped = F.regexp_replace(F.regexp_replace(vcf_id, ";-", ""), "rs.+;", "")
    plain = ~vcf_id.contains("rs") & ~vcf_id.contains(";-")
    return (
        F.when(vcf_id.contains("."), F.lit(None).cast("string"))
        .when(plain, vcf_id)
        .when(~stripped.rlike("rs.+"), stripped)
    )
