"""Packing documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence it fills best.
If none has room, a new one is opened with the permitted length that costs
least.  Which lengths to open depends on all pieces together, so several
opening rules are tried on the same pieces and the cheapest packing is kept.
Finally every sequence is cut down to the shortest permitted length that holds
its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import save, whole_text

LENGTHS = (2048, 4096, 8192, 16384)
TOGETHER = 50_000  # pieces packed together in one task


def cost(length: int, attention: float = 1 / 32768) -> float:
    """What a sequence of this length costs to train on: linear layers, and attention that grows with its square."""
    return length * (1 + attention * length)


def best_fit(sizes: Sequence[int], lengths: Sequence[int], largest: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of every piece, and the length of every sequence, opening none over ``largest``.

    ``sizes`` is in descending order and holds no piece over ``largest``.
    """
    used: list[int] = []
    opened: list[int] = []
    room: list[tuple[int, int]] = []  # (free places, sequence), ascending
    places = np.zeros((2, len(sizes)), np.int64)
    for i, size in enumerate(sizes):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            # Later, smaller pieces can fill what is left, so the cost of a place decides, not the waste of the moment.
            free = min((n for n in lengths if size <= n <= largest), key=lambda n: (cost(n) / n * max(size, n - size), n))
            sequence = len(used)
            used.append(0)
            opened.append(free)
        places[:, i] = sequence, used[sequence]
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    return places[0], places[1], [next(n for n in lengths if n >= u) for u in used]


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece (at most the largest length): its sequence, its offset in it, and the sequence's length."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    tried = [best_fit(falling, lengths, n) for n in lengths if not falling or n >= falling[0]]
    # Long pieces may need the largest length while the short ones pack more cheaply among themselves.
    for n in lengths[:-1]:
        cut = int(np.searchsorted(-sizes[order], -n))
        if 0 < cut < len(falling):
            a, b = best_fit(falling[:cut], lengths, lengths[-1]), best_fit(falling[cut:], lengths, n)
            tried.append((np.concatenate([a[0], b[0] + len(a[2])]), np.concatenate([a[1], b[1]]), a[2] + b[2]))
    sequences, offsets, capacity = min(tried, key=lambda t: sum(map(cost, t[2])))
    result = np.zeros((3, len(sizes)), np.int64)
    result[:, order] = sequences, offsets, np.array(capacity, np.int64)[sequences]
    return result[0], result[1], result[2]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, together: int = TOGETHER) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    Tokens are the UTF-8 bytes of the text, with one more that ends the
    document.  Documents longer than the largest permitted length are cut into
    pieces of that length and a rest; all others stay whole.  Returns doc_id,
    piece (int, from 0), start and tokens (long: the piece's bytes in its
    document), sequence_id (string), capacity (int: the sequence's length) and
    position (long: where the piece begins in it).  A missing or empty text is
    one end token; repeated rows are packed one by one; no documents give no
    rows.  Pieces are dealt evenly, without regard to any key, to tasks that
    each pack up to ``together`` of them at a time.
    """
    lengths = sorted(lengths)
    longest = lengths[-1]
    size = (F.octet_length(whole_text()) + 1).cast("long")
    pieces = (docs.select("doc_id", size.alias("size"))
              .select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / longest).cast("int"))).alias("piece"))
              .withColumn("start", F.col("piece").cast("long") * longest)
              .select("doc_id", "piece", "start", F.least(F.lit(longest).cast("long"), F.col("size") - F.col("start")).alias("tokens")))
    pieces = save(pieces, "pieces")
    tasks = pieces.count() // together + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, group, waiting, rows = TaskContext.get().partitionId(), 0, [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            sequences, offsets, capacity = pack(table.column("tokens").to_numpy(), lengths)
            names = pa.array([f"{task}-{group}-{s}" for s in sequences.tolist()])
            for name, column in (("sequence_id", names), ("capacity", pa.array(capacity.astype(np.int32))), ("position", pa.array(offsets))):
                table = table.append_column(name, column)
            return table.to_batches()[0]

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= together:
                yield packed()
                waiting, rows, group = [], 0, group + 1
        if rows:
            yield packed()

    return pieces.repartition(tasks).mapInArrow(place, "doc_id long, piece int, start long, tokens long, "
                                                       "sequence_id string, capacity int, position long")
