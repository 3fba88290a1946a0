"""Removing every long passage that occurs more than once in a corpus.

A byte goes if some 200-byte string that covers it also starts anywhere else.
Whether strings repeat is read off a suffix order: equal strings are
neighbours there, with a common prefix at least as long as they are.

The order is built column by column over many documents at once: each round
puts one further symbol in front of every text's current suffix, re-sorts the
suffixes by it and updates the permuted symbols (a Burrows-Wheeler transform of the
collection) and the common prefixes of neighbours.  Rounds over whole texts
would number as many as the longest text has bytes, so the corpus is cut first:

1. Each 200-byte string is represented by its anchor, the short string inside
   it with the smallest hash.  Equal strings have equal anchors at equal
   places.  Strings whose anchor occurs once in the corpus cannot repeat.
2. The text around each repeated anchor is aligned at the anchor and dealt to
   tasks by it.  There the columns are few, and suffixes need comparing only
   with those that start in the same column.

Spark's shuffle files hold the pieces on disk and feed them to the rounds one
task's share at a time.  Anchors too frequent for one task are settled by
counting hashes of their strings, which aggregates before it shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import save, whole_text

LENGTH = 200  # bytes of a string that may not repeat
ANCHOR = 64  # bytes of an anchor
BLOCK = 1 << 20  # strings of a long text looked at together
PLACE = np.uint64((1 << 22) - 1)  # low bits of a sort key that hold a place in a block
BASE = 0x9E3779B97F4A7C15
TOGETHER = 12_000  # aligned pieces a task orders together
FREQUENT = 20_000  # occurrences from which an anchor's strings are counted instead


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared ... modulo 2 ** 64."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
    return found[:count]


def anchors(text: bytes, up: np.ndarray, down: np.ndarray, length: int, anchor: int) -> Iterator[np.ndarray]:
    """Columns (hash, first, lead, strings): runs of strings that share an anchor, ``lead`` bytes behind the first."""
    for start in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - start), start).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[:len(data)], dtype=np.uint64)])
        hashes = (sums[anchor:] - sums[:-anchor]) * down[:len(data) - anchor + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = (least & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(places)) + 1])
        count = np.diff(np.append(first, len(places)))
        yield np.stack([hashes[places[first]].view(np.int64), first + start, places[first] - first, count])


def repeated_columns(pieces: list[bytes], leads: np.ndarray, groups: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of every string of ``length`` bytes that another piece of its group has at the same place.

    ``leads`` says where in each piece the anchor begins; a piece holds all
    strings from its first byte on that lie within it.
    """
    before = length - anchor  # columns left of the anchor
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    left = before - leads
    symbols = np.zeros((before + length, len(pieces)), np.uint8)  # one row per column of the alignment
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[offset + left[piece], piece] = flat

    order = np.argsort(groups, kind="stable")
    group = np.unique(groups[order], return_inverse=True)[1].astype(np.int64) << 8
    common = np.where(np.diff(group, prepend=-1) != 0, -1, 0)  # with the neighbour above; -1 at the top of a group
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for column in range(len(symbols) - 1, -1, -1):
        inserted = group + symbols[column][order]
        if not (inserted[1:] >= inserted[:-1]).all():
            moved = np.argsort(inserted, kind="stable")
            # The new neighbours' common prefix is the least one met on the way between their old places.
            above = np.concatenate([[0], moved[:-1]])
            common = least_between(common, above, moved)
            order, inserted = order[moved], inserted[moved]
        same = np.diff(inserted, prepend=-1) == 0
        common = np.where(same, common + 1, np.where(np.diff(group, prepend=-1) != 0, -1, 0))
        if column > before:
            continue
        valid = (left[order] <= column) & (column + length <= left[order] + sizes[order])
        run = np.cumsum(common < length)
        repeated = valid & (np.bincount(run, valid)[run] > 1)
        if repeated.any():
            hit = order[repeated]
            found.append((hit, column - left[hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def least_between(values: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For each pair of places the least of ``values`` after the one and up to the other; 0 where ``above`` isn't above."""
    result = np.zeros(len(values), values.dtype)
    span = below - above
    level, width = values, 1  # level[i]: the least of values[i : i + width]
    while width <= span.max(initial=0):
        now = np.flatnonzero((span >= width) & (span < 2 * width))
        result[now] = np.minimum(level[above[now] + 1], level[below[now] - width + 1])
        if len(level) <= width:
            break
        level = np.minimum(level[:-width], level[width:])
        width *= 2
    return result


def removed(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes removed, maximal runs of them and the SHA-256 of the rest, for sorted ranges that may overlap."""
    kept, spans, end, digest = 0, 0, 0, hashlib.sha256()
    for first, last in ranges:
        if first > end or spans == 0:
            digest.update(text[end:first])
            kept += first - end
            spans += 1
        end = max(end, last)
    digest.update(text[end:])
    return end - kept, spans, digest.hexdigest()


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, together: int = TOGETHER,
                   frequent: int = FREQUENT) -> DataFrame:
    """What is left of each document without its repeated strings of ``length`` bytes.

    Returns doc_id, n_bytes, n_removed and n_spans (long: maximal removed
    runs) and kept_sha256 (lowercase hex of the remaining bytes).  Strings are
    judged on the input, within single texts, overlapping ones included.  A
    missing text is empty; texts shorter than ``length`` keep all; repeated
    rows count as documents of their own, so they lose everything else.
    """
    text = whole_text()
    whole = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))
    summary = save(whole.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                F.sha2("text", 256).alias("sha256")), "texts")
    # Equal texts get equal results, so one of each is looked at; which one is told by the smallest doc_id.
    texts = summary.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BLOCK + length
        up, down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
        seen: set[int] = set()
        for batch in batches:
            parts, owners = [], []
            for value, owner in zip(batch.column("text"), batch.column("text_id").to_pylist()):
                raw = value.as_py().encode("utf-8", "surrogatepass")
                if len(raw) >= length and owner not in seen:
                    seen.add(owner)
                    for part in anchors(raw, up, down, length, anchor):
                        parts.append(part)
                        owners.append(np.full(part.shape[1], owner))
            if parts:
                columns = [*np.concatenate(parts, axis=1), np.concatenate(owners)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c.astype(np.int32)) for c in columns[1:4]), pa.array(columns[4])],
                                                 ["anchor", "first", "lead", "strings", "text_id"])

    found = save(whole.select("text", "text_id").mapInArrow(find, "anchor long, first int, lead int, strings int, text_id long"), "anchors")
    place = F.xxhash64("text_id", "first")
    repeated = (found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n"))
                .filter("a != b").select("anchor", (F.col("n") > frequent).alias("frequent")))
    wanted = found.join(repeated, "anchor").groupBy("text_id").agg(
        F.collect_set(F.struct("anchor", "first", "lead", "strings", "frequent")).alias("found"))
    held = save(whole.withColumnRenamed("text_id", "_id")
                .join(wanted.join(texts, "text_id"), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("_id") == F.col("text_id")))
                .select("text_id", F.encode("text", "UTF-8").alias("bytes"), "found"), "held-texts")

    def cut(first, size):
        return F.substr(F.col("bytes"), first + 1, size)
    pieces = save(held.select("text_id", F.explode(F.transform(F.filter("found", lambda f: ~f["frequent"]), lambda f: F.struct(
        f["anchor"].alias("anchor"), f["first"].alias("first"), f["lead"].alias("lead"),
        cut(f["first"], f["strings"] + length - 1).alias("piece")))).alias("p")).select("text_id", "p.*"), "pieces")
    shares = pieces.count() // together + 1

    def order(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        owners, first = table.column("text_id").to_numpy(), table.column("first").to_numpy().astype(np.int64)
        # Repeated rows of one document can bring a piece twice.
        single = np.unique(np.stack([owners, first]), axis=1, return_index=True)[1]
        table, owners, first = table.take(single), owners[single], first[single]
        piece, offset = repeated_columns(table.column("piece").to_pylist(), table.column("lead").to_numpy().astype(np.int64),
                                         table.column("anchor").to_numpy(), length, anchor)
        starts = np.lexsort((offset, piece))
        piece, at = piece[starts], first[piece[starts]] + offset[starts]
        cuts = np.flatnonzero((np.diff(piece) != 0) | (np.diff(at) != 1)) + 1
        head = np.concatenate([[0], cuts]) if len(piece) else cuts
        tail = np.append(cuts, len(piece)) - 1 if len(piece) else cuts
        return pa.table({"text_id": owners[piece[head]], "first": at[head], "last": at[tail] + length})

    ordered = (pieces.withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)))
               .groupBy("share").applyInArrow(order, "text_id long, first long, last long"))
    # Strings of frequent anchors: one row each, told apart by two hashes.
    strings = (held.select("text_id", "bytes", F.explode(F.filter("found", lambda f: f["frequent"])).alias("f"))
               .select("text_id", F.explode(F.transform(F.sequence(F.col("f.first"), F.col("f.first") + F.col("f.strings") - 1), lambda at: F.struct(
                   at.cast("long").alias("first"), F.xxhash64(cut(at, F.lit(length))).alias("a"),
                   F.xxhash64(F.lit(1), cut(at, F.lit(length))).alias("b")))).alias("s")).select("text_id", "s.*"))
    often = strings.groupBy("a", "b").agg(F.min(place).alias("x"), F.max(place).alias("y")).filter("x != y").select("a", "b")
    counted = strings.join(often, ["a", "b"], "left_semi").select("text_id", "first", (F.col("first") + length).alias("last"))
    ranges = ordered.union(counted).groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [removed(raw.as_py(), [(r["first"], r["last"]) for r in found.as_py()]) for raw, found in zip(batch.column("bytes"), batch.column("ranges"))]
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), *(pa.array([r[i] for r in results], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string())))],
                                             ["text_id", "n_removed", "n_spans", "kept"])

    cleaned = (held.join(ranges, "text_id").select("text_id", "bytes", "ranges")
               .mapInArrow(finish, "text_id long, n_removed long, n_spans long, kept string").dropDuplicates(["text_id"]))
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    nothing = hashlib.sha256().hexdigest()
    return (summary.join(texts.select("text_id", "copies").filter("copies > 1"), "text_id", "left").join(cleaned, "text_id", "left")
            .select("doc_id", "n_bytes",
                    F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(copied, nothing).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256")))
