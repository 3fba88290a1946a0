"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  Minima under many hash functions,
joined in bands, bring similar sets into common buckets.  An odd sketch then
tells which sets of a bucket are worth a full comparison: the set's smallest
hashes (its MinHash sample, the whole set if that is small) flip one bit each
of a bitmap, so what two sets share cancels out in the XOR of their bitmaps,
and the bits left over count how many hashes they don't share.  At high
similarity that is a sharp estimate from few bytes.  Links are confirmed on
the full sets, and confirmed links chain into components.

Within a bucket, pairs that the sketches find clearly similar are thinned out
to the tree that joins them, since more of them can't change the components.
Confirmation goes from the most similar pairs on and skips pairs that earlier
ones have already joined, so large groups of copies cost few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import smallest_reachable
from cohortlens.llm.runs import parts, within
from cohortlens.llm.stages import save

BANDS, ROWS = 40, 6  # two sets of similarity 0.85 meet in no band with probability 6e-9
SAMPLE = 1024  # smallest hashes that a sketch folds
BITS = 2048  # of a sketch
CHUNK = 2048  # sets of one bucket that a task compares with as many others
PAIRS = 1 << 16  # pairs whose sketches are compared at once
_FACTORS = np.random.default_rng(85).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the word shingles, in order.

    A-Z are lower-cased, words are what ASCII white space separates; fewer
    words than ``size`` are one shingle, and a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - min(size, len(words)) + 1
    joined = np.full(count, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        joined = (joined ^ hashed[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def bands(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band: the minima of its hash functions, joined."""
    least, high = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 2048):  # parts that stay in the processor's cache
        np.minimum(least, (high[start:start + 2048] * _FACTORS[:, None]).min(axis=1), out=least)
    rows = least.reshape(BANDS, ROWS)
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), i) for i, row in enumerate(rows)], np.uint64).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> bytes:
    """The bitmap in which each of the smallest hashes has flipped one bit."""
    flips = np.bincount((hashes[:SAMPLE] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(53)).astype(np.int64), minlength=BITS)
    return np.packbits(flips & 1).tobytes()


def sketches(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, mark (a hash of the text), n_shingles, set_id (a 128-bit hash of the set), bands and sketch of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(text.as_py(), size) for text in batch.column("text"))
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), bands(s), odd_sketch(s)) if len(s) else (0, None, None, None) for s in sets]
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names)

    names = ["doc_id", "mark", "n_shingles", "set_id", "bands", "sketch"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _mark().alias("mark")).mapInArrow(
        work, f"doc_id {kind}, mark long, n_shingles long, set_id binary, bands array<long>, sketch binary")


def _mark() -> Column:
    """Tells texts with the same doc_id apart."""
    return F.xxhash64("text")


def bits_allowed(sizes: np.ndarray, others: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to how many differing bits two sketches' sets are clearly similar, and beyond how many they can't be.

    Similarity s leaves (1 - s) / (1 + s) of the two samples' hashes unshared.
    For sets that are sampled, six standard deviations are added or taken away;
    for whole sets the bits can only be too few, by pairs that fall together.
    """
    a, b = np.minimum(sizes, SAMPLE), np.minimum(others, SAMPLE)
    unshared = (a + b) * (100 - percent) / (100 + percent)
    sampled = np.maximum(sizes, others) > SAMPLE
    noise = np.where(sampled, 6 * np.sqrt(2 * unshared), 0)
    # Where one set is whole and the other isn't, the whole one has hashes beyond the other's sample.
    uneven = np.where(sampled, np.maximum(0, np.minimum(np.maximum(sizes, others) - SAMPLE, SAMPLE * (100 - percent) // percent)) * (np.minimum(sizes, others) < SAMPLE), 0)
    return unshared - noise - 4, unshared + noise + uneven


def similar_pairs(sketch: np.ndarray, size: np.ndarray, bucket: np.ndarray, own: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Pairs (i, j) within each bucket to confirm, with their share of the bits allowed.

    Rows are in order of ``bucket``.  ``own`` tells the two parts of a bucket
    apart: if it has both, only pairs across are wanted.
    """
    ends = np.searchsorted(bucket, bucket, side="right")
    later = ends - np.arange(len(bucket)) - 1
    crossing = np.bincount(bucket, ~own, int(bucket[-1]) + 1)[bucket] > 0
    found = []
    for start, stop in parts(np.concatenate(([0], np.cumsum(later))), PAIRS):
        i = np.repeat(np.arange(start, stop), later[start:stop])
        j = within(np.arange(start, stop) + 1, later[start:stop])
        fits = (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])) & (~crossing[i] | (own[i] != own[j]))
        i, j = i[fits], j[fits]
        differ = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
        near, far = bits_allowed(size[i], size[j], percent)
        keep = differ <= far
        found.append((i[keep], j[keep], (differ / np.maximum(far, 1))[keep], (differ <= near)[keep]))
    i, j, share, sure = (np.concatenate(c) for c in zip(*found))
    # Of the clearly similar pairs keep those that join something new, the most similar first.
    group, kept = np.arange(len(size)), []
    at = np.flatnonzero(sure)
    at = at[np.argsort(share[at], kind="stable")]
    while len(at := at[group[i[at]] != group[j[at]]]):
        ends = np.concatenate((group[i[at]], group[j[at]]))
        best = np.full(len(group), len(at))
        np.minimum.at(best, ends, np.tile(np.arange(len(at)), 2))
        chosen = at[np.unique(best[best < len(at)])]
        kept.append(chosen)
        group = _joined(group, i[chosen], j[chosen])
    at = np.concatenate([*kept, np.flatnonzero(~sure & (group[i] != group[j]))]).astype(np.int64)
    return i[at], j[at], share[at]


def _joined(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group`` (each row's smallest member) after joining the groups of each i and j."""
    while (apart := group[i] != group[j]).any():
        a, b = group[i[apart]], group[j[apart]]
        lower = group.copy()
        np.minimum.at(lower, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(lower, lower[lower]):
            lower = lower[lower]
        group = lower[group]
    return group


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of nodes of ``sets`` (node, n_shingles, bands, sketch) to confirm, with the share of the bits allowed.

    A bucket of any size is compared whole, in parts that tasks can hold.
    """
    member = sets.select("node", F.posexplode("bands").alias("band", "value"))
    # Bands that bring the same sets together count once.
    same = ["count", "first", "last", "sum"]
    crowded = save(member.groupBy("band", "value").agg(
        F.count("*").alias("count"), F.min("node").alias("first"), F.max("node").alias("last"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"))
        .filter("count > 1").groupBy(same).agg(F.min(F.struct("band", "value")).alias("b")).select("b.*", "count"), "buckets")
    split = F.ceil(F.col("count") / CHUNK).cast("int")
    rows = (member.join(crowded, ["band", "value"]).join(sets.select("node", "n_shingles", "sketch"), "node")
            .withColumns({"parts": split, "part": F.pmod(F.xxhash64("node"), split.cast("long")).cast("int")})
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("band", "value", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    (F.col("part") <= F.col("other")).alias("own"), "node", "n_shingles", "sketch"))
    total = crowded.agg(F.sum(F.col("count") * F.ceil(F.col("count") / CHUNK))).first()[0] or 0

    def compare(table: pa.Table) -> pa.Table:
        keys = [table.column(n).to_numpy() for n in ("band", "value", "i", "j")]
        order = np.lexsort(keys)
        bucket = np.cumsum(np.any([np.diff(k[order], prepend=k[order[0]]) != 0 for k in keys], axis=0))
        node, size, own = (table.column(n).to_numpy()[order] for n in ("node", "n_shingles", "own"))
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, BITS // 64)[order]
        i, j, share = similar_pairs(bits, size, bucket, own, percent)
        return pa.table({"a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j]), "share": share.astype(np.float64)})

    # A group holds whole parts of buckets, about twice as many rows as a part at most has.
    batch = F.pmod(F.xxhash64("band", "value", "i", "j"), F.lit(total // (2 * CHUNK) + 1))
    return rows.groupBy(batch.alias("batch")).applyInArrow(compare, "a long, b long, share double").groupBy("a", "b").agg(F.min("share").alias("share"))


def confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets (``full``: node, hashes) are similar enough."""
    sides = pairs.select("a", "b")
    for side in ("a", "b"):
        sides = sides.join(full.select(F.col("node").alias(side), F.col("hashes").alias(f"set_{side}")), side)
    both = sides.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size(F.array_intersect("set_a", "set_b")).alias("shared"))
    return both.filter(F.lit(100) * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def joined_sets(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """(node, root) for every set that confirmed pairs join to a smaller node.

    Each round confirms the most similar open pairs of every component, four
    times as many as the round before, and drops pairs that are joined by then.
    """
    links, roots, many = None, None, 1
    left = save(pairs.select("a", "b", "share", F.col("a").alias("root_a"), F.col("b").alias("root_b")), "open-pairs")
    while not left.isEmpty():
        ends = left.select("a", "b", "share", F.explode(F.array("root_a", "root_b")).alias("root"))
        best = ends.withColumn("place", F.row_number().over(Window.partitionBy("root").orderBy("share", "a", "b"))).filter(F.col("place") <= many)
        chosen = save(best.select("a", "b").distinct(), "chosen-pairs")
        found = confirm(chosen, full, percent)
        links = save(found if links is None else links.union(found), "confirmed-pairs")
        roots = save(smallest_reachable(links), "roots")
        left = left.join(chosen, ["a", "b"], "left_anti").select("a", "b", "share")
        for side in ("a", "b"):
            left = (left.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
                    .withColumn(f"root_{side}", F.coalesce(f"root_{side}", side)))
        left = save(left.filter("root_a != root_b"), "open-pairs")
        many *= 4
    return roots if roots is not None else pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked if at least ``percent`` of the shingles in either
    are in both.  component_id is the smallest doc_id reachable over links,
    the document's own included, and ``kept`` marks the document that has it.

    A text that is missing or has no words has no shingles and is linked with
    nothing.  Repeated rows are returned as often as they occur and share what
    is said of them.  A null doc_id counts only where a component has no other.
    """
    prints = save(sketches(docs, size), "sketches")
    # Equal sets are one node, whatever their number.
    sets = save(prints.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min_by(F.struct("doc_id", "mark", "n_shingles", "bands", "sketch"), F.struct("doc_id", "mark")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "set_id", "first_id", "one.*"), "sets")
    pairs = save(candidates(sets, percent), "candidates")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = save(_full_sets(docs, sets.join(asked, "node").select("node", "doc_id", "mark"), size), "full-sets")
    grouped = sets.join(joined_sets(pairs, full, percent), "node", "left").select("set_id", "first_id", F.coalesce("root", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = save(grouped.join(least, "root").select("set_id", "component_id"), "components")
    return (prints.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, hashes): all shingles of the documents named in ``wanted`` (node, doc_id, mark)."""
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), size).view(np.int64) for t in texts], pa.list_(pa.int64()))

    named = wanted.select("node", F.col("doc_id").alias("id"), F.col("mark").alias("id_mark"))
    texts = docs.select("doc_id", "text", _mark().alias("mark"))
    found = texts.join(named, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("id_mark"))).dropDuplicates(["node"])
    return found.select("node", hashes("text").alias("hashes"))
