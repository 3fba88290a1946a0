"""ClinVar submitter reports: commented, tab-separated text returned after a submission.

A report holds ``##`` comment lines (the third is ``##Date: yyyy-MM-dd``),
one ``#`` line per column description, then a ``#`` header naming the
columns, then records that begin and end with an empty field.  Only a line
that starts with ``#`` is a comment: a ``#`` inside a record is data.

Input is the report text as lines (path, line_no, line).  Per file, the
header is the last comment line and the date the last comment holding
``Date:``; both are found with one aggregation per file and joined back to
the records, so records are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.paths import file_name
from cohortlens.functions.text import report_row_date

# The classification column changed name between report versions.
CLASSIFICATION_COLUMNS = ("Clinical_significance", "Germline_classification")

REPORT_COLUMNS = [
    "path", "line_no", "submission_id", "report_date", "VariationID", "SCV", "Your_variant_description_HGVS",
    "classification", "Date_last_evaluated", "Submitted_gene", "Status", "Info",
]


def _field(names: Column, fields: Column, name: str) -> Column:
    idx = F.array_position(names, name)
    return _at(fields, idx)


def _at(fields: Column, idx: Column) -> Column:
    value = F.when(idx > 0, F.get(fields, (idx - 1).cast("int")))
    return F.when(value != "", value)


def report_headers(lines: DataFrame) -> DataFrame:
    """(path, names, date_text, report_date, submission_id): one row per report file."""
    c = F.col
    comments = lines.filter(c("line").startswith("#"))
    per_file = comments.groupBy("path").agg(
        F.max_by(c("line"), c("line_no")).alias("header"),
        F.max_by(c("line"), F.when(c("line").contains("Date:"), c("line_no"))).alias("date_line"),
    )
    date_text = F.trim(F.get(F.split(c("date_line"), "Date:", 2), 1))
    return per_file.select(
        "path",
        F.split(F.regexp_replace(c("header"), "^#", ""), "\t", -1).alias("names"),
        date_text.alias("date_text"),
        F.try_to_date(date_text, "yyyy-MM-dd").alias("report_date"),
        F.substring_index(file_name(c("path")), "_", 1).alias("submission_id"),
    )


def parse_submitter_reports(lines: DataFrame) -> DataFrame:
    """One row per report record with its file's submission id and date."""
    c = F.col
    records = lines.filter(~c("line").startswith("#")).select(
        "path", "line_no", F.split(c("line"), "\t", -1).alias("fields")
    )
    joined = records.join(report_headers(lines), "path")
    names, fields = c("names"), c("fields")
    classification_idx = F.greatest(*[F.array_position(names, n) for n in CLASSIFICATION_COLUMNS])
    return joined.select(
        "path", "line_no", "submission_id", "report_date",
        _field(names, fields, "VariationID").alias("VariationID"),
        _field(names, fields, "SCV").alias("SCV"),
        _field(names, fields, "Your_variant_description_HGVS").alias("Your_variant_description_HGVS"),
        _at(fields, classification_idx).alias("classification"),
        report_row_date(_field(names, fields, "Date_last_evaluated")).alias("Date_last_evaluated"),
        _field(names, fields, "Submitted_gene").alias("Submitted_gene"),
        _field(names, fields, "Status").alias("Status"),
        _field(names, fields, "Info").alias("Info"),
    )
