"""Nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector; the signed axis it then lies nearest to is its bucket.
Vectors at a small angle often share one.  Large tables use the axes of several
rotations together as a bucket, so buckets grow in number, not in size.  Several
tables with rotations of their own, and several buckets tried per query and
table, collect candidates; their inner products with the query decide.

How many tables and buckets to try is measured: a few queries are compared with
every row first, and the cheapest setting that finds enough of their nearest
rows is taken.  So vectors of unequal length only cost more, and the share of
rows compared falls as a table grows.

A bucket with many vectors or queries is split into blocks, each a task's work
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.stages import save

TABLES = (4, 8, 16, 32)  # numbers of tables to choose from
PROBES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)  # numbers of buckets tried in each table
RECALL = 0.96  # share of the nearest rows that the measured queries must find
MEASURED = 100  # queries measured
FILLED = 200  # vectors a bucket should hold on average before one more rotation tells them apart
COPY = 200  # comparisons that take as long as sending a vector to a bucket
PART = 20_000  # vectors, or queries, of a bucket that one task compares at a time


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of ``table``; the dimension is filled up to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    for sign in signs:
        turned, half = turned * sign, 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), size)
            half *= 2
    return turned


def buckets(vectors: np.ndarray, table: int, rotations: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest buckets of each vector in ``table``, likeliest first.

    A bucket joins the nearest signed axis of each rotation.  The less a vector
    is turned away from its nearest axes, the likelier its neighbours lie there.
    Without rotations there is one bucket.
    """
    codes, losses = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for rotation in range(rotations):
        turned = rotated(vectors, table * rotations + rotation)
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        both = np.concatenate([turned, -turned], axis=1)
        axes = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        near = np.take_along_axis(both, axes, axis=1)
        # Both lists ascend in loss, so the i-th of one with the j-th of the other has i * j others before it.
        i, j = np.nonzero(np.outer(np.arange(1, codes.shape[1] + 1), np.arange(1, axes.shape[1] + 1)) <= probes)
        total = losses[:, i] + ((near[:, :1] - near) ** 2)[:, j]
        best = np.argsort(total, axis=1, kind="stable")[:, :probes]
        codes = np.take_along_axis(codes[:, i] * both.shape[1] + axes[:, j], best, axis=1)
        losses = np.take_along_axis(total, best, axis=1)
    return codes


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable(vector: Column, size: int) -> Column:
    """True for vectors of the right size with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def compare(queries: pa.Table, vectors: pa.Table, nearest: int) -> pa.Table:
    """The best ``nearest`` of ``vectors`` for each query, and all that tie with the last."""
    ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        points, asked = matrix(vectors.column("embedding")), matrix(queries.column("embedding"))
        for start in range(0, len(asked), 512):
            block = asked[start:start + 512]
            scores = block @ points.T
            scores[query_ids[start:start + 512, None] == ids[None, :]] = -np.inf
            count = min(nearest, len(ids))
            # Products of a matrix may differ in the last digits: close ones are taken along and computed alike below.
            least = np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count]
            i, j = np.nonzero((scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (scores > -np.inf))
            found.append((query_ids[start + i], ids[j], (block[i] * points[j]).sum(axis=1)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_of(found: DataFrame, nearest: int) -> DataFrame:
    """query_id, rank, vec_id and score of the best ``nearest`` found for each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def candidates(queries: DataFrame, vectors: DataFrame, nearest: int, tables: int, rotations: int, probes: int, part: int = PART) -> DataFrame:
    """query_id, vec_id and score of the best candidates, possibly with repeats."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def placed(rows: DataFrame, count: int) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("embedding")) if len(batch) else None
                for table in range(tables if len(batch) else 0):
                    for near in buckets(points, table, rotations, count).T:
                        yield pa.RecordBatch.from_arrays([pa.array(near * tables + table), *batch.columns], ["bucket", "vec_id", "embedding"])
        return rows.select("vec_id", "embedding").mapInArrow(place, f"bucket long, vec_id long, embedding {kind}")

    asked, stored = placed(queries, probes), placed(vectors, 1)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").count().filter(F.col("count") > part).select("bucket", F.ceil(F.col("count") / part).alias(name))
    crowded = save(blocks(asked, "query_blocks").join(blocks(stored, "vector_blocks"), "bucket", "full"), "crowded-buckets")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        mine, others = F.coalesce(own, F.lit(1)), F.coalesce(other, F.lit(1))
        return (rows.join(crowded, "bucket", "left").withColumn(own, F.pmod(F.xxhash64("vec_id"), mine))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), others - 1))))
    block = ["bucket", "query_blocks", "vector_blocks"]
    return (dealt(asked, "query_blocks", "vector_blocks").groupBy(*block).cogroup(dealt(stored, "vector_blocks", "query_blocks").groupBy(*block))
            .applyInArrow(lambda a, b: compare(a, b, nearest), "query_id long, vec_id long, score double"))


def measured_setting(queries: DataFrame, vectors: DataFrame, nearest: int, size: int, asked: int, stored: int,
                     filled: int = FILLED) -> tuple[int, int, int]:
    """(tables, rotations, probes): the least work that finds ``RECALL`` of the nearest rows of ``MEASURED`` queries.

    If no setting does, buckets of fewer rotations are tried; without any, every row is compared.
    """
    axes = 2 << max(size - 1, 0).bit_length()
    sample = save(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED), "measured-queries")
    best = nearest_of(candidates(sample, vectors, nearest, 1, 0, 1).distinct(), nearest)
    pairs = (best.join(vectors.select("vec_id", F.col("embedding").alias("near")), "vec_id")
             .join(sample.select(F.col("vec_id").alias("query_id"), "embedding"), "query_id").select("embedding", "near").toArrow())
    if not len(pairs):
        return 1, 0, 1
    points, near = matrix(pairs.column("embedding")), matrix(pairs.column("near"))
    for rotations in range(max(1, int(np.log(max(stored / filled, 1)) / np.log(axes))), 0, -1):
        most = min(PROBES[-1], axes ** rotations)
        # The place of the neighbour's bucket among those its query tries, for each table.
        places = np.full((max(TABLES), len(points)), most)
        for table in range(max(TABLES)):
            hit = buckets(points, table, rotations, most) == buckets(near, table, rotations, 1)
            places[table] = np.where(hit.any(axis=1), hit.argmax(axis=1), most)
        settings = [(COPY * tables * (stored + asked * probes) + asked * tables * probes * stored / axes ** rotations, tables, probes)
                    for tables in TABLES for probes in PROBES if probes <= most and (places[:tables].min(axis=0) < probes).mean() >= RECALL]
        if settings:
            return min(settings)[1], rotations, min(settings)[2]
    return 1, 0, 1


def nearest_neighbours(embeddings: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """query_id, rank (int, from 1), vec_id and score of each query's nearest rows by inner product.

    ``embeddings`` has vec_id and embedding; ``is_query`` tells the queries
    among them.  All other rows are candidates; ties go to the smaller vec_id.
    Null, zero and non-finite vectors, those of another size than most have
    and rows without vec_id take no part.  Of rows that share a vec_id the
    smallest vector counts.  A query that its buckets give too few candidates
    is compared with every row.
    """
    sizes = embeddings.groupBy(F.size("embedding").alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 1
    rows = save(embeddings.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"), size))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest; one more, as a query isn't its own neighbour.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    stored = save(rows.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= nearest + 1).drop("n"), "candidates")
    queries, total = rows.filter(is_query), rows.count()
    setting = measured_setting(queries, stored, nearest, size, queries.count(), stored.count())
    found = save(candidates(queries, stored, nearest, *setting).distinct(), "found")
    enough = found.groupBy("query_id").count().filter(F.col("count") >= min(nearest, total - 1))
    lacking = save(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), "lacking")
    if lacking.take(1):
        found = found.union(candidates(lacking, stored, nearest, 1, 0, 1)).distinct()
    return nearest_of(found, nearest)
