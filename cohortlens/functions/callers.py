"""Which known variant callers found a call.

The ``set`` INFO field lists the callers that agree on a record, separated by
commas.  Tokens match whole and with case; unknown callers are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.schemas import CALLERS


def caller_flag(caller_set: Column, token: str) -> Column:
    """1 when the comma-separated caller list holds ``token`` exactly, else 0 (null too).

    ``,a,b,`` contains ``,t,`` exactly when ``t`` is one of the tokens, so no
    list is built per row.
    """
    wrapped = F.concat(F.lit(","), caller_set, F.lit(","))
    return F.coalesce(wrapped.contains(f",{token},").cast("int"), F.lit(0))


def caller_flags(caller_set: Column) -> dict[str, Column]:
    """One 0/1 column per known caller, keyed by the warehouse column name."""
    return {name: caller_flag(caller_set, token) for name, token in CALLERS.items()}


def caller_count(flags: dict[str, Column]) -> Column:
    """``cantidad``: how many known callers found the call."""
    total = None
    for name in CALLERS:
        total = flags[name] if total is None else total + flags[name]
    return total
