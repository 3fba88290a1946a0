"""Patient, run and design encoded in the paths of call files and VCFs.

Call files live at ``<root>/design_NN/<run>/<any folder>/<sample><suffix>_VariantsToTable_final.txt``,
with ``/`` or ``\\`` between segments.  The sample suffix is one of
``_degvcf_intervar``, ``_Step9_degvcf_intervar``, ``_Step9`` or none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_SEPARATOR = r"[/\\]"
CALL_FILE_ENDING = "_VariantsToTable_final.txt"
ANNOTATION_SUFFIX = "_degvcf_intervar"
STEP_SUFFIX = "_Step9"


def path_segments(path: Column) -> Column:
    return F.split(path, SEGMENT_SEPARATOR, -1)


def _slashed(path: Column) -> Column:
    """The path with ``/`` as its only separator (a plain substring replace)."""
    return F.replace(path, F.lit("\\"), F.lit("/"))


def _segment_from_end(path: Column, k: int) -> Column:
    """Segment ``k`` from the end (1 is the last), or null when the path is shorter.

    These run once per call row, so the path is taken apart only once for all of its segments.
    """
    return F.try_element_at(F.split(_slashed(path), "/", -1), F.lit(-k))


def strip_ending(name: Column, ending: str) -> Column:
    return F.when(name.endswith(ending), F.left(name, F.length(name) - len(ending))).otherwise(name)


def strip_sample_suffixes(name: Column) -> Column:
    """Removes the annotation suffix and every ``_Step9`` from a file stem."""
    return F.replace(F.replace(name, F.lit(ANNOTATION_SUFFIX), F.lit("")), F.lit(STEP_SUFFIX), F.lit(""))


def call_file_patient(path: Column) -> Column:
    return strip_sample_suffixes(strip_ending(_segment_from_end(path, 1), CALL_FILE_ENDING))


def call_file_run(path: Column) -> Column:
    """The third segment from the end: ``<run>/<any>/<file>``."""
    return _segment_from_end(path, 3)


DESIGN_SEGMENT = "/design_"


def call_file_design(path: Column) -> Column:
    """The number NN of the first ``design_NN`` segment, or null.

    Substring functions only: the text after ``/design_`` up to the next
    separator must be a whole number.
    """
    p = F.concat(F.lit("/"), _slashed(path))
    at = F.instr(p, DESIGN_SEGMENT)
    rest = F.substring(p, at + len(DESIGN_SEGMENT), F.lit(1 << 30))
    digits = F.substring_index(rest, "/", 1)
    return F.when((at > 0) & digits.rlike("^[0-9]+$"), digits.try_cast("int"))


def vcf_patient(path: Column) -> Column:
    """VCF file name without ``.vcf``, the annotation suffix and every ``_Step9``."""
    return strip_sample_suffixes(strip_ending(_segment_from_end(path, 1), ".vcf"))


def vcf_run(path: Column) -> Column:
    """The folder holding the VCF file."""
    return _segment_from_end(path, 2)


def file_name(path: Column) -> Column:
    return _segment_from_end(path, 1)
