"""Choosing documents that read like a trusted sample, by importance resampling.

Two generative models of hashed n-grams are estimated: one from documents
labelled as good, one from the whole corpus.  A document's importance weight
is the ratio of its probabilities under the two.  Documents are then drawn
without replacement in proportion to their weights: each log weight gets
Gumbel noise and the k largest sums win.

The n-grams are three successive bytes of the text (they tell spelling,
case, symbols and layout) and pairs of successive words that are equal or not
(they tell repetition).
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import packed, unpacked

BINS = 1 << 15  # hashed byte n-grams
EQUAL, UNEQUAL = BINS, BINS + 1  # further bins: a word repeats the one before it, or not
BLOCK = 1 << 20  # bytes of a long text looked at together
SMOOTHING = 0.5
EVIDENCE = 100.0  # a document counts as so many independent n-grams, however long it is
NO_TEXT = -1e4  # log weight of a text without any n-gram
SCALE = 1 << 20  # selection keys are compared in steps of 1 / SCALE


def gram_bins(text: bytes) -> Iterator[np.ndarray]:
    """The bins of all byte n-grams, in blocks of bounded size."""
    for start in range(0, max(len(text) - 2, 0), BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + 2, len(text) - start), start).astype(np.uint32)
        mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
        yield mixed >> np.uint32(17)


def repeated_words(text: bytes) -> tuple[int, int]:
    """How many words equal the word before them, and how many don't."""
    words = text.split()
    equal = sum(map(eq, words, words[1:]))
    return equal, max(len(words) - 1, 0) - equal


def count_grams(docs: DataFrame, good: str, text: str = "text") -> np.ndarray:
    """Two rows of n-gram counts: over all texts, and over those where the boolean column ``good`` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS + 2), np.int64)
        for batch in batches:
            for value, trusted in zip(batch.column(0), batch.column(1).to_pylist()):
                raw = (value.as_py() or "").encode("utf-8", "surrogatepass")
                rows = slice(0, 2 if trusted else 1)
                for bins in gram_bins(raw):
                    total[rows, :BINS] += np.bincount(bins, minlength=BINS)
                total[rows, EQUAL:] += repeated_words(raw)
        used = np.nonzero(total[0])[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["bin", "raw", "target"])

    sums = (docs.select(text, good).mapInArrow(count, "bin long, raw long, target long")
            .groupBy("bin").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    total = np.zeros((2, BINS + 2))
    for row in sums.collect():  # one row per bin at most
        total[:, row["bin"]] = row["raw"], row["target"]
    return total


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Per bin, the log of its probability in the target over that in the raw text."""
    ratios = np.zeros(BINS + 2)
    for part in (slice(0, BINS), slice(EQUAL, BINS + 2)):
        raw, target = counts[:, part] + SMOOTHING
        ratios[part] = np.log(target / target.sum()) - np.log(raw / raw.sum())
    return ratios


def log_weight(text: bytes, ratios: np.ndarray) -> float:
    total, grams = 0.0, 0
    for bins in gram_bins(text):
        total += ratios[bins].sum()
        grams += len(bins)
    if not grams:
        return NO_TEXT
    equal, unequal = repeated_words(text)
    pairs = equal * ratios[EQUAL] + unequal * ratios[UNEQUAL]
    return EVIDENCE * (total / grams + pairs / max(equal + unequal, 1))


def with_log_weight(docs: DataFrame, ratios: np.ndarray, text: str = "text", into: str = "log_weight") -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([log_weight((t.as_py() or "").encode("utf-8", "surrogatepass"), shared.value) for t in texts], pa.float64())
    return docs.withColumn(into, column(F.col(text)))


def gumbel(*columns: str) -> Column:
    """Standard Gumbel noise that depends on the row alone, so a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *columns), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def key_of_rank(keys: DataFrame, k: int) -> int:
    """The k-th largest value of the only column (long), from counts by leading bits: nothing is sorted."""
    name, above, prefix = keys.columns[0], 0, None
    for shift in (48, 32, 16, 0):
        rows = keys if prefix is None else keys.filter(F.shiftright(F.col(name), shift + 16) == prefix)
        counts = rows.groupBy(F.shiftright(F.col(name), shift).alias("p")).count().collect()  # up to 65536 rows
        for row in sorted(counts, key=lambda r: -r["p"]):
            if above + row["count"] >= k:
                prefix = row["p"]
                break
            above += row["count"]
    return prefix


def separating_weight(scored: list[tuple[float, int]]) -> float:
    """The log weight that tells labelled good (1) from bad (0) documents best: halfway across the widest such gap."""
    if not scored:
        return NO_TEXT
    values, good = (np.array(x, float) for x in zip(*sorted(scored)))
    kept = np.append(np.cumsum(good[::-1])[::-1], 0) / max(good.sum(), 1)
    dropped = np.insert(np.cumsum(1 - good), 0, 0) / max((1 - good).sum(), 1)
    edges = np.concatenate(([NO_TEXT], values, [values[-1] + 1]))
    gaps = np.diff(edges)
    at = max(range(len(gaps)), key=lambda i: (round(kept[i] + dropped[i], 9), gaps[i]))
    # Without any bad document below there is no gap to halve; a few units leave room for unlabelled good ones.
    return (edges[at] + edges[at + 1]) / 2 if at else edges[1] - 20


def resample(docs: DataFrame, labels: DataFrame, labelled: int = 20_000, weights: bool = True) -> DataFrame:
    """The documents drawn, with all their columns, ``log_weight`` and ``selection_key`` (both double).

    ``labels`` has doc_id and quality (1: good, 0: bad).  At most ``labelled``
    of its rows, chosen by a hash, serve as the trusted sample and for
    choosing how many documents to draw: as many as weigh more than the log
    weight that best separates the labelled good from the bad.  All counts
    are over the whole corpus.  Texts without three bytes are drawn last;
    labels of unknown documents, null labels and null doc_ids are passed over.
    Without any labels all documents with text are drawn.  Rows that tie with
    the last one drawn are drawn too.  The two new columns replace any of the
    same name; without ``weights`` they are left out and all columns stay as they were.
    """
    known = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
             .orderBy(F.xxhash64(F.lit("label"), "doc_id"), "doc_id").limit(labelled)
             .withColumnRenamed("doc_id", "_id"))
    marked = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"), "left")
    counts = count_grams(marked.select("text", F.coalesce(F.col("_quality") == 1, F.lit(False)).alias("good")), "good")
    if counts[1].sum() == 0:
        counts[1] = counts[0]
    ratios = log_ratios(counts)
    judged = with_log_weight(docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")), ratios)
    least = separating_weight([tuple(r) for r in judged.select("log_weight", "_quality").collect()])

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("selection_key", F.col("log_weight") + gumbel("row.doc_id"))
    scored = keyed(with_log_weight(packed(docs), ratios, "row.text"))
    as_long = F.floor(F.col("selection_key") * SCALE).cast("long")
    keys = scored.select(as_long.alias("key"), (F.col("log_weight") >= least).alias("wanted")).persist()
    wanted = keys.filter("wanted").count()
    last = key_of_rank(keys.select("key"), wanted) if wanted else None
    keys.unpersist()
    drawn = scored.filter(as_long >= F.lit(last)) if wanted else scored.limit(0)
    return unpacked(drawn, docs.columns, *["log_weight", "selection_key"] * weights)
