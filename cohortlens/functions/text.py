"""Dates and fixed texts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def parse_release_date(text: str) -> _dt.date:
    """A release date given as ``2024-04-04`` or ``240404``."""
    text = text.strip()
    for fmt in ("%Y-%m-%d", "%y%m%d"):
        try:
            return _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a release date: {text!r}")


def parse_load_time(text: str) -> _dt.datetime:
    """A load time given as ``2024-05-01 00:00:00`` or ``2024-05-01``."""
    text = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a load time: {text!r}")


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = parse_release_date(value)
    return F.lit(value).cast("date")


def timestamp_lit(value: str | _dt.datetime) -> Column:
    """A load time as a timestamp literal, read in the session time zone."""
    if isinstance(value, str):
        value = parse_load_time(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def report_row_date(text: Column) -> Column:
    """Row dates of a submitter report, ``MM/dd/yy``."""
    return F.try_to_date(text, "MM/dd/yy")


# Justification written on every benign assertion of a submission.
EVIDENCE_COMMENT = (
    "This variant is classified as Benign based on local population frequency. "
    "This variant was detected in {frecuencia}% of patients studied in a panel designed for "
    "{condition}. Number of patients: {cantidad_pacientes}. Only high quality variants are reported."
)


def evidence_comment(frecuencia: Column, cantidad_pacientes: Column, condition: str) -> Column:
    head, rest = EVIDENCE_COMMENT.split("{frecuencia}")
    middle, tail = rest.split("{cantidad_pacientes}")
    middle = middle.replace("{condition}", condition)
    return F.concat(
        F.lit(head), frecuencia.cast("string"), F.lit(middle), cantidad_pacientes.cast("string"), F.lit(tail)
    )
