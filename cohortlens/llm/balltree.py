"""Ranked lexical search: the documents that score highest for each of some items, exactly.

A document is a sparse vector of integer term scores, which grow with a term's
occurrences, its rarity in the corpus and the shortness of the document; its
score for an item is the sum over the item's terms.  That is an inner product,
so a ball tree finds the highest: documents lie in nested balls, and no
document can score more for an item than the ball's centre does plus the
ball's radius along the item's terms.  An item takes the most promising ball first and
stops when no ball left can reach its tenth best score.

Every task searches trees over the documents it reads and keeps the best of
each item, so only these are shuffled.  A sample of the documents is searched
first: its tenth best scores are reached by ten documents for sure, and prune
all other trees from the start.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.runs import parts, within
from cohortlens.llm.stages import save

LEAF = 128  # documents scored one by one
TREE_TERMS = 2_000_000  # term scores that one tree holds at most, unless a single document has more
ITEM_BYTES = 250_000  # text of the items that are searched in one pass over the documents
SAMPLE = 64  # one document in so many sets the first bounds
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, which comes last among equal scores

# Letters (A-Z in lower case), digits and all characters beyond ASCII make up terms; the rest parts them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text with their repeats; a missing text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class Ball:
    """Documents ``rows`` of a tree; without ``parts`` they are scored directly."""

    rows: np.ndarray
    parts: tuple[int, int] | None = None


class BallTree:
    """A tree over sparse vectors: row i has the scores ``values`` of the terms ``columns`` from ``starts[i]`` on."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.columns, self.values, self.width = starts, columns, values, width
        self.balls: list[Ball] = []
        centres, radii, spreads = [], [], []
        waiting = [np.arange(len(starts) - 1)]
        self.balls.append(Ball(waiting[0]))
        for ball in self.balls:  # grows on the way
            at, rows = self.entries(ball.rows)
            own, scores = self.columns[at], self.values[at].astype(np.float64)
            centre = np.bincount(own, scores, width) / len(ball.rows)
            # |v - c|^2 = |c|^2 + sum over v's terms of v^2 - 2 v c
            away = centre @ centre + np.bincount(rows, scores * (scores - 2 * centre[own]), len(ball.rows))
            highest = np.zeros(width)
            np.maximum.at(highest, own, scores)
            centres.append(centre)
            spreads.append(highest - centre)
            # Rounding can hide a distance of about this size.
            radii.append(math.sqrt(max(0.0, away.max()) + 1e-9 * (centre @ centre + scores.max(initial=0) ** 2 * 4)))
            if len(ball.rows) > LEAF:
                # Halve along the line from the document farthest from the centre to the one farthest from that.
                far = self.dense(ball.rows[int(away.argmax())])
                other = np.bincount(rows, scores * (scores - 2 * far[own]), len(ball.rows)).argmax()
                side = np.bincount(rows, scores * (far - self.dense(ball.rows[int(other)]))[own], len(ball.rows))
                order = np.argsort(side, kind="stable")
                ball.parts = len(self.balls), len(self.balls) + 1
                self.balls += [Ball(ball.rows[order[:len(order) // 2]]), Ball(ball.rows[order[len(order) // 2:]])]
        self.centres, self.radii, self.spreads = np.array(centres), np.array(radii), np.array(spreads)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` are, and the place in ``rows`` that each belongs to."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        return within(self.starts[rows], sizes), np.repeat(np.arange(len(rows)), sizes)

    def dense(self, row: int) -> np.ndarray:
        part = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.columns[part], self.values[part], self.width)

    def bounds(self, item: np.ndarray) -> np.ndarray:
        """For every ball a score that none of its documents exceeds for the item with these terms.

        The radius counts along the item's terms only: there it is at most the
        whole radius, and at most what any document has beyond the centre.
        """
        beyond = np.minimum(math.sqrt(len(item)) * self.radii, self.spreads[:, item].sum(axis=1))
        return (self.centres[:, item].sum(axis=1) + beyond) * (1 + 1e-9) + 1

    def search(self, item: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], least: int, count: int) -> list[tuple[int, int]]:
        """``best`` (score, minus id; ascending) with the documents that belong among the ``count`` highest of at least ``least``."""
        bound = self.bounds(item)
        asked = np.zeros(self.width, np.int64)
        asked[item] = 1
        waiting = [(-bound[0], 0)]
        while waiting:
            most, at = heapq.heappop(waiting)
            if -most < (best[0][0] if len(best) == count else least):
                break
            ball = self.balls[at]
            if ball.parts:
                for part in ball.parts:
                    heapq.heappush(waiting, (-bound[part], part))
                continue
            places, rows = self.entries(ball.rows)
            hit = asked[self.columns[places]] == 1
            scores = np.zeros(len(ball.rows), np.int64)
            np.add.at(scores, rows[hit], self.values[places[hit]])
            for row in np.flatnonzero(scores >= max(least, best[0][0] if len(best) == count else least)):
                new = int(scores[row]), -int(ids[ball.rows[row]])
                if len(best) < count:
                    heapq.heappush(best, new)
                elif new > best[0]:
                    heapq.heapreplace(best, new)
        return best


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all its terms) and, of the terms in ``vocabulary``, their numbers and how often they occur."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                known = [(vocabulary[t], c) for t, c in Counter(found).items() if t in vocabulary]
                sizes.append(len(found))
                numbers.append([t for t, _ in known])
                counts.append([c for _, c in known])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
            .mapInArrow(work, "doc_id long, n long, terms array<int>, counts array<long>"))


def best_of_tasks(vectors: DataFrame, items: dict[int, np.ndarray], weights: np.ndarray, totals: tuple[int, int],
                  least: dict[int, int], count: int) -> DataFrame:
    """(item, doc_id, score): the ``count`` highest scores of every item among the documents of each task."""
    rows, all_terms = totals

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {item: [] for item in items}
        for batch in batches:
            ids, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
            starts = np.concatenate(([0], np.cumsum(batch.column("terms").value_lengths().to_numpy()))).astype(np.int64)
            columns, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            length = np.repeat(10 + 90 * n * rows // all_terms, np.diff(starts))
            values = weights[columns] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            for first, last in parts(starts, TREE_TERMS):
                part = slice(starts[first], starts[last])
                tree = BallTree(starts[first:last + 1] - starts[first], columns[part], values[part], len(weights))
                for item, own in items.items():
                    tree.search(own, ids[first:last], best[item], least.get(item, 1), count)
        found = [(item, -doc, score) for item, kept in best.items() for score, doc in kept]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["item", "doc_id", "score"])

    return vectors.filter("size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(work, "item long, doc_id long, score long")


def highest(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of every item, ranked from 1; equal scores by ascending doc_id."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def search(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` documents that score highest for every item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term's weight
    is floor(1000 ln((2N + 2) / (2 df + 1))), for N documents with any term
    and df with this one.  It counts (1000000000 tf) div (1000 tf + 8 m) times
    in a document that has it tf times, where m is 10 plus 90 times the
    document's terms over the mean.  Only scores above 0 are returned.

    Rows that share an item_id are one item with the terms of all their texts;
    a missing item_id is an item too.  Repeated documents rank one by one.
    Missing and empty texts have no terms.  Items are searched in blocks of
    bounded size, each block in its own pass over all documents.
    """
    kind = items.schema["item_id"].dataType
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // ITEM_BYTES + 1, None
    for block in range(blocks):
        rows = items.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().to_pylist()
        part = search_block(docs, rows, count)
        if part is not None:
            ids, ranked = part
            names = docs.sparkSession.createDataFrame([(i, v) for i, v in enumerate(ids)], f"item long, item_id {kind.simpleString()}")
            ranked = ranked.join(F.broadcast(names), "item").select(
                "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
            found = ranked if found is None else found.union(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    return found


def search_block(docs: DataFrame, rows: list[dict], count: int) -> tuple[list, DataFrame] | None:
    """The ids of some items and their best documents, by the place of the id; None without any terms."""
    own: dict = {}
    for row in rows:
        own.setdefault(row["item_id"], set()).update(terms(row["text"]))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
    asked = {i: np.array(sorted(vocabulary[t] for t in found)) for i, found in enumerate(own.values()) if found}
    if not asked:
        return None
    vectors = save(term_counts(docs, vocabulary), "term-counts")
    with_terms, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not all_terms:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for term, found in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = found
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    totals = (with_terms, all_terms)
    sample = vectors.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    first = highest(best_of_tasks(sample, asked, weights, totals, {}, count), count).filter(F.col("rank") == count).select("item", "score")
    least = {item: score for item, score in first.collect()}
    return list(own), highest(best_of_tasks(vectors, asked, weights, totals, least, count), count)
