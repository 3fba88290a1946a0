"""cohortlens: a Spark warehouse for cohort analytics on sequencing variants.

The package turns per-sample variant call files, raw VCF text, panel designs,
patient and run registers and returned ClinVar reports into seven warehouse
tables, finds the well-supported variants that are common in a cohort, gives
them standard names, prepares ClinVar submission sheets and merges the
returned accessions back.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - column expressions (genotype coding, depth reconciliation,
  id extraction, name repair, ...).
* ``operators`` - DataFrame-to-DataFrame building blocks (filters, keep-first
  deduplication, carrier counts, lookup joins, key checks, upserts).
* ``sources`` - readers and writers (tables, text lines, VCF, call files,
  submitter reports, delimited exports, stage checkpoints).
* ``plans`` - the end-to-end jobs built from the pieces above.
* ``streaming`` - continuous ingestion of call files.
* ``jobs`` - one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["schemas"]
