"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint holds, for each of 64 bits, the majority over the
hashes of its word shingles.  Documents whose fingerprints differ in few bits
are linked, and links chain into components.

To find the links, a vantage-point tree partitions the distinct fingerprints
by Hamming distance: at each branch those within a radius of the vantage
point go inside, the others outside.  By the triangle inequality two linked
fingerprints can only be parted if the inner one lies within the link distance
of the boundary, so such boundary fingerprints are also handed to the outer
side: every link is then whole within some leaf, and all else is pruned.  The
upper tree (built from a bounded sample) deals the fingerprints out to shards;
each shard goes on splitting until its parts are small enough to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import smallest_reachable
from cohortlens.llm.stages import packed, save

LEAST_SAMPLE, SAMPLE = 2_048, 200_000  # fingerprints that shape the upper tree: 64 for each shard within these bounds
SHARD = 20_000  # fingerprints a shard should hold
LEAF = 512  # fingerprints compared with each other directly


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no words.

    A-Z are lower-cased, words are what ASCII white space separates, shingles
    are hashed with their repeats (XXH64, seed 42); a text with fewer words
    than a shingle is one shingle.  A bit is 1 if over half the hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    last = ends[size - 1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 16):  # very long texts in parts of bounded memory
        part = slice(at, at + (1 << 16))
        values = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[part].tolist(), last[part].tolist())], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with their fingerprints as signed 64-bit numbers in ``into``."""
    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))
    return docs.withColumn(into, column(F.col(text)))


def distance(values: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ other)


def split(values: np.ndarray, bits: int, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part ``values`` with the least overlap, or None if none parts them."""
    rng = np.random.default_rng(seed)
    best, chosen = 0.9, None
    for vantage in values[rng.integers(0, len(values), 6)]:
        far = np.sort(distance(values[rng.integers(0, len(values), 512)] if len(values) > 512 else values, vantage))
        for share in (0.35, 0.5, 0.65):
            radius = int(far[int(share * (len(far) - 1))])
            inner, shared = np.mean(far <= radius), np.mean((far <= radius) & (far > radius - bits))
            largest = max(inner, 1 - inner + shared)
            if largest + shared / 2 < best:
                best, chosen = largest + shared / 2, (vantage, radius)
    return chosen


def sides(values: np.ndarray, vantage: np.uint64, radius: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values go inside, and which outside; those near the boundary go to both."""
    far = distance(values, vantage)
    return far <= radius, far > radius - bits


def upper_tree(sample: np.ndarray, bits: int, depth: int, seed: int = 1) -> tuple | None:
    """Nested (vantage, radius, inside, outside); None is a shard."""
    if depth == 0 or len(sample) < 32 or (found := split(sample, bits, seed)) is None:
        return None
    inside, outside = sides(sample, *found, bits)
    return (int(found[0]), found[1], upper_tree(sample[inside], bits, depth - 1, 2 * seed),
            upper_tree(sample[outside], bits, depth - 1, 2 * seed + 1))


def shards_of(values: np.ndarray, tree: tuple | None, bits: int, number: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions in ``values``) for every shard of the tree that gets any."""
    stack = [(tree, number, np.arange(len(values)))]
    while stack:
        node, number, at = stack.pop()
        if node is None:
            if len(at):
                yield number, at
            continue
        inside, outside = sides(values[at], np.uint64(node[0]), node[1], bits)
        stack += [(node[2], 2 * number, at[inside]), (node[3], 2 * number + 1, at[outside])]


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` (each the position of a smaller or equal member) after linking the positions ``i`` and ``j``."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def compare_all(values: np.ndarray, bits: int) -> np.ndarray:
    """For each value the position of the smallest member of its component, comparing every pair in blocks."""
    labels = np.arange(len(values))
    for start in range(0, len(values), LEAF):
        near = distance(values[start:start + LEAF, None], values[None, start:]) <= bits
        i, j = np.nonzero(np.triu(near, 1))
        labels = join_labels(labels, i + start, j + start)
    return labels


def links_within(values: np.ndarray, bits: int) -> np.ndarray:
    """For distinct ``values``: rows (i, smallest member of i's component) for all i that aren't it themselves."""
    found, stack = [], [(np.arange(len(values)), 1)]
    while stack:
        at, seed = stack.pop()
        if len(at) > LEAF and (chosen := split(values[at], bits, seed)) is not None:
            inside, outside = (at[side] for side in sides(values[at], *chosen, bits))
            if max(len(inside), len(outside)) < 0.95 * len(at):
                stack += [(inside, 2 * seed % 1_000_003), (outside, (2 * seed + 1) % 1_000_003)]
                continue
        labels = compare_all(values[at], bits)
        linked = np.nonzero(labels != np.arange(len(at)))[0]
        found.append(np.stack([at[linked], at[labels[linked]]]))
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    labels = join_labels(np.arange(len(values)), i, j)
    linked = np.nonzero(labels != np.arange(len(values)))[0]
    return np.stack([linked, labels[linked]], axis=1)


def fingerprint_links(distinct: DataFrame, bits: int, shard: int = SHARD) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``distinct`` (column fingerprint) at ``bits`` or fewer bits."""
    total = distinct.count()
    depth = max(2, math.ceil(math.log2(max(1, total) / shard))) + 1
    tree = None
    if total > shard // 4:
        order, size = F.xxhash64(F.lit("sample"), "fingerprint"), min(SAMPLE, max(LEAST_SAMPLE, 64 * total // shard))
        sample = np.array([r[0] for r in distinct.orderBy(order, "fingerprint").limit(size).collect()], np.int64).view(np.uint64)
        tree = upper_tree(sample, bits, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for number, at in shards_of(values.view(np.uint64), tree, bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number, np.int64)), pa.array(values[at])], ["shard", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy()
        found = links_within(values.view(np.uint64), bits)
        return pa.table({"a": values[found[:, 0]], "b": values[found[:, 1]]})

    return (distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, bits: int = 2, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 lowercase hex digits) and component_id of every document.

    component_id is the smallest doc_id reachable over links of ``bits`` or
    fewer differing bits, the document's own included.  A missing text is
    empty; texts without words have fingerprint 0 and link like any other.
    Repeated rows are returned as often as they occur; a null doc_id counts
    only if its whole component has no other.
    """
    prints = save(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    return prints.join(_components(prints, bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _components(prints: DataFrame, bits: int) -> DataFrame:
    """(fingerprint, root, component_id): one row per distinct fingerprint."""
    distinct = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(fingerprint_links(distinct, bits))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(least, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, bits: int = 2, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.

    Same columns as ``docs``.  If several different rows share that doc_id, the
    one with the smallest fingerprint and row hash stays; of equal rows one stays.
    """
    values = [F.col(f"row.`{name}`") for name in docs.columns]
    row = {"_row": F.xxhash64(*values), "_check": F.xxhash64(F.lit("check"), *values)}
    prints = save(fingerprints(packed(docs), shingle, "row.text").select(
        "row.doc_id", "fingerprint", *[value.alias(name) for name, value in row.items()]), "fingerprints")
    first = (prints.join(_components(prints, bits), "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id", "root").agg(F.min(F.struct("fingerprint", "_row", "_check")).alias("k"))
             .select("k._row", "k._check"))
    return packed(docs).withColumns(row).join(first, list(row), "left_semi").dropDuplicates(list(row)).select("row.*")
