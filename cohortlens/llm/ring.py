"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring of hash values.  A row
goes to the first point clockwise of its own hash.  A shard takes no more
rows than its capacity: rows that find it full continue clockwise to the next
shard with room.  Capacities bound every load, and a shard that is added or
removed moves only the rows of its arcs and what overflowed there.

Rows never travel to the driver.  It receives one count per arc and salt (a
number fixed by the parameters), works out which stretch of each arc's rows
goes to which shard, and sends those few stretches back as a small table.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.stages import save, whole_text

CELLS = 1 << 16  # the ring's resolution
STRETCHES = "arc int, first long, last long, shard int, slot0 long"


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a cell taken twice stays with the lower shard."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            owner.setdefault(int.from_bytes(digest, "big") % CELLS, shard)
    return sorted(owner.items())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may take.  Without slack they add up to ``rows`` and differ by one at most."""
    if slack > 0:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def stretches(arc_rows: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(arc, first, last, shard, slot0): ranks first..last-1 of an arc's rows fill the shard's slots from slot0."""
    room, taken, placed, waiting = list(room), [0] * len(room), [], []

    def put(arc: int, first: int, last: int, shard: int) -> int:
        count = min(last - first, room[shard])
        if count:
            placed.append((arc, first, first + count, shard, taken[shard]))
            taken[shard] += count
            room[shard] -= count
        return first + count

    for arc, rows in enumerate(arc_rows):
        first = put(arc, 0, rows, owners[arc])
        if first < rows:
            waiting.append((arc, first, rows))
    for arc, first, rows in waiting:
        for step in range(1, len(owners) + 1):
            if first == rows:
                break
            first = put(arc, first, rows, owners[(arc + step) % len(owners)])
    return placed


def shard_rows(items: DataFrame, position: Column, order: list[str], shards: int, virtual_nodes: int = 64,
               slack: float = 0.1, salts: int = 64) -> DataFrame:
    """``items`` with ``shard`` (int) and ``slot`` (long, from 0 without gaps in each shard).

    ``position`` is a 64-bit hash that places a row on the ring; rows with
    equal positions stay in one shard unless it fills up.  ``order`` names the
    columns that number the rows of an arc; rows equal in all of them are
    interchangeable.  ``slack`` is the share a load may exceed the mean by; at
    0 all row counts are at most one apart.  Each arc is numbered in
    ``salts`` independent parts, so one frequent position is spread over that
    many tasks.  Any column may be null.  An empty table gives an empty table.
    """
    spark = items.sparkSession
    points = ring_points(shards, virtual_nodes)
    cells = [cell for cell, _ in points]
    owners = [shard for _, shard in points]
    # Cells up to a virtual node belong to it; those behind the last one wrap around to the first.
    arcs, before = [], -1
    for arc, cell in enumerate(cells):
        arcs.append((arc, before + 1, cell))
        before = cell
    if before < CELLS - 1:
        arcs.append((0, before + 1, CELLS - 1))
    cell_arcs = (spark.createDataFrame(arcs, "_arc int, low int, high int")
                 .select("_arc", F.explode(F.sequence("low", "high")).alias("_cell")))
    placed = (items
              .withColumn("_cell", F.pmod(position, F.lit(CELLS)).cast("int"))
              .withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), *order), F.lit(salts)).cast("int"))
              .join(F.broadcast(cell_arcs), "_cell").drop("_cell"))
    counts = {(r["_arc"], r["_salt"]): r["count"] for r in placed.groupBy("_arc", "_salt").count().collect()}
    arc_rows, offsets = [0] * len(owners), []
    for (arc, salt), rows in sorted(counts.items()):
        offsets.append((arc, salt, arc_rows[arc]))
        arc_rows[arc] += rows
    found = stretches(arc_rows, owners, capacities(sum(arc_rows), shards, slack))
    numbered = (placed
                .withColumn("_rank", F.row_number().over(Window.partitionBy("_arc", "_salt").orderBy(*order)))
                .join(F.broadcast(spark.createDataFrame(offsets, "_arc int, _salt int, _offset long")), ["_arc", "_salt"])
                .withColumn("_rank", F.col("_rank") - 1 + F.col("_offset")))
    table = spark.createDataFrame(found, STRETCHES)
    return (numbered.join(F.broadcast(table), (F.col("_arc") == table["arc"]) & (F.col("_rank") >= table["first"])
                          & (F.col("_rank") < table["last"]))
            .withColumn("slot", F.col("slot0") + F.col("_rank") - F.col("first"))
            .drop("_arc", "_salt", "_offset", "_rank", "arc", "first", "last", "slot0"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, row counts at most one apart.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32
    (unsigned), law (``rows``), shard, slot and grown_shard (null: where a row
    goes also depends on the other rows).  Equal texts share a ring position,
    so copies stay together until their shard is full.  A missing text is
    empty; repeated rows are placed one by one.
    """
    text = whole_text()
    items = save(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).cast("long").alias("text_crc32"), F.xxhash64(text).alias("position")),
                 "shard-items")
    sharded = shard_rows(items, F.col("position"), ["position", "doc_id", "size"], shards, slack=0)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
