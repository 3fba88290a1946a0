"""Mixing sources to target weights by iterative proportional fitting.

The corpus is a table of tokens by source, language and topic.  Raking scales
its cells until the totals of every source, language and topic have the
shares asked for; what the three say together is otherwise left as it was.
Each document then stays with the probability its cell was calibrated to.
Groups with less than their share of the corpus are taken whole and fall short
of it, so a scarce group doesn't shrink the others; on request the shares are
met exactly, in a mixture as large as the scarcest group allows.

Only the cell totals reach the driver.  Values without a target of their own
share one cell each, so the targets given bound the number of cells.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import packed, unpacked, whole_text

log = logging.getLogger(__name__)

REST = "(rest)"  # stands for all values without a target of their own

# What a text is about, by plain marks; the first that fits counts.
TOPICS = {
    "licensed": r"(?i)\b(?:licen[sc]ed?|copyright)\b",
    "contact": r"@|\+[0-9]{1,3} ?\(",
    "figures": r"[0-9]{4}",
}


def topic(text: Column) -> Column:
    """The topic of a text by ``TOPICS``; ``general`` where none fits."""
    found = F.when(F.lit(False), F.lit(""))
    for name, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), name)
    return found.otherwise("general")


def smoothed_shares(totals: Mapping[str, float], power: float = 0.7, least: float = 0.005) -> dict[str, float]:
    """Target shares proportional to a power of the present ones: small groups gain, large ones lose.

    Groups with less than ``least`` of all tokens are pooled as the rest, so
    there are at most 1 / least + 1 targets.
    """
    whole = sum(totals.values())
    pooled: dict[str, float] = {}
    for name, tokens in totals.items():
        name = name if tokens >= least * whole else REST
        pooled[name] = pooled.get(name, 0) + tokens
    raised = {name: (tokens / whole) ** power for name, tokens in pooled.items() if tokens > 0}
    return {name: share / sum(raised.values()) for name, share in raised.items()}


def rake(cells: np.ndarray, targets: list[np.ndarray], size: float, rounds: int = 2000) -> np.ndarray:
    """Tokens to take from each of ``cells`` for ``size`` tokens in all.

    ``cells`` has one axis for each of ``targets`` (shares that add up to 1).
    Every round scales each cell by the geometric mean of what its slices lack
    or have too much, but takes no more from a cell than it holds.  Targets
    that contradict each other, or ask for more than there is, are so met with
    the least divergence from all of them.
    """
    taken = cells * min(1.0, size / max(cells.sum(), 1e-300))
    for _ in range(rounds):
        before = taken
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(cells.ndim) if i != axis)
            now = before.sum(axis=others)
            factor = np.divide(target * size, now, out=np.ones_like(now), where=now > 0) ** (1 / cells.ndim)
            taken = taken * np.expand_dims(factor, others)
        taken = np.minimum(taken, cells)
        if np.abs(taken - before).max(initial=0) <= 1e-7 * size:
            break
    return taken


def share_error(taken: np.ndarray, targets: list[np.ndarray]) -> float:
    """The largest difference between a share of ``taken`` and its target."""
    sums = [taken.sum(axis=tuple(i for i in range(taken.ndim) if i != axis)) for axis in range(taken.ndim)]
    return max(float(np.abs(now / max(taken.sum(), 1e-300) - target).max(initial=0)) for now, target in zip(sums, targets))


def reachable(cells: np.ndarray, targets: list[np.ndarray]) -> list[np.ndarray]:
    """``targets`` without the shares of empty slices: nothing can be drawn where there is nothing."""
    found = []
    for axis, target in enumerate(targets):
        there = cells.sum(axis=tuple(i for i in range(cells.ndim) if i != axis)) > 0
        found.append(np.where(there, target, 0) / max(target[there].sum(), 1e-300))
    return found


def keep_probabilities(cells: np.ndarray, targets: list[np.ndarray], tolerance: float = 0.002) -> np.ndarray:
    """The share of each cell to keep for the largest mixture whose shares are all within ``tolerance`` of the targets.

    If the targets contradict each other, as when one language comes from one
    source only, the least error that any size has is allowed on top.
    """
    targets, whole = reachable(cells, targets), cells.sum()
    low, high = 0.01, 1.0
    allowed = tolerance + share_error(rake(cells, targets, low * whole), targets)
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (middle, high) if share_error(rake(cells, targets, middle * whole), targets) <= allowed else (low, middle)
    return np.divide(rake(cells, targets, low * whole), cells, out=np.ones_like(cells), where=cells > 0)


def keep_scarce_whole(cells: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """The share of each cell to keep if every group may have its target share of the whole corpus, or all it has if that is less."""
    return np.divide(rake(cells, reachable(cells, targets), cells.sum()), cells, out=np.ones_like(cells), where=cells > 0)


def mix(docs: DataFrame, power: float = 0.7, targets: Mapping[str, Mapping[str, float]] | None = None, exact: bool = False,
        topics: str | None = None, details: bool = True) -> DataFrame:
    """The documents drawn for the target mixture, with all their columns and ``_topic`` and ``keep_probability``.

    Tokens are counted as UTF-8 bytes of the text.  ``targets`` has a share
    for each value of ``source``, ``lang`` and ``_topic``; by default all are
    smoothed by ``power``.  Scarce groups are taken whole and may fall short of
    their share; with ``exact`` all others shrink to match them.  No document is drawn twice.  The draw depends on
    doc_id and text alone, so it repeats exactly, and repeated rows stay or go
    together.  The share of all tokens that is kept and the largest error of a
    target share are logged, as a warning if the error is over 0.005.  A null source or language is a value of its own; texts that are
    null or empty carry no tokens and go with the others of their cell.

    ``topics`` names the column with each document's topic; without it topics
    are read off the text by ``TOPICS``.  The two new columns replace any of
    the same name; without ``details`` they are left out and all columns stay
    as they were.
    """
    margins = ("source", "lang", "_topic")
    text = whole_text("row.text")
    tagged = packed(docs).select("row", "row.source", "row.lang", (F.col(f"row.`{topics}`") if topics else topic(text)).alias("_topic"))
    named = {c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in margins}
    tokens = F.sum(F.octet_length(text)).cast("double").alias("tokens")
    if targets is None:
        # One row per value of one margin; the rest is pooled before the margins are crossed.
        by_value = tagged.select(F.explode(F.array(*[F.struct(F.lit(c).alias("margin"), v.alias("value")) for c, v in named.items()])).alias("m"), "row")
        totals = by_value.groupBy("m.margin", "m.value").agg(tokens)
        whole = totals.filter(F.col("margin") == "lang").agg(F.sum("tokens")).first()[0] or 0
        large = totals.filter(F.col("tokens") >= 0.005 * whole).collect()  # at most 200 rows for each margin
        targets = {}
        for c in margins:
            found = {r["value"]: r["tokens"] for r in large if r["margin"] == c}
            targets[c] = smoothed_shares(found | {REST: max(whole - sum(found.values()), 0)}, power) if whole else {REST: 1.0}
    pooled = {f"_{c}_cell": F.when(v.isin(*targets[c]), v).otherwise(REST) for c, v in named.items()}
    celled = tagged.withColumns(pooled)
    counted = celled.groupBy(*pooled).agg(tokens).collect()
    values = [sorted(set(targets[c]) | {REST}) for c in margins]
    places = [{v: i for i, v in enumerate(vs)} for vs in values]
    cells = np.zeros([len(vs) for vs in values])
    for row in counted:
        cells[tuple(place[row[i]] for i, place in enumerate(places))] = row["tokens"]
    wanted = [np.array([targets[c].get(v, 0.0) for v in vs]) for c, vs in zip(margins, values)]
    shares = (keep_probabilities if exact else keep_scarce_whole)(cells, wanted)
    error = share_error(shares * cells, wanted) if cells.any() else 0.0
    log.log(logging.WARNING if error > 0.005 else logging.INFO, "The mixture keeps %.1f%% of all tokens; its shares are up to %.3f off their targets",
            100 * (shares * cells).sum() / max(cells.sum(), 1), error)
    rows = [(*(row[i] for i in range(3)), float(shares[tuple(place[row[i]] for i, place in enumerate(places))])) for row in counted]
    table = docs.sparkSession.createDataFrame(rows, ", ".join(f"{c} string" for c in pooled) + ", keep_probability double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "row.doc_id", "row.text"), 11) + 0.5) / float(1 << 53)
    drawn = celled.join(F.broadcast(table), list(pooled)).filter(uniform < F.col("keep_probability"))
    return unpacked(drawn, docs.columns, *["_topic", "keep_probability"] * details)
