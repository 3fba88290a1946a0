"""Which tokens of two tokenizers stand for the same piece of a text.

Every token covers a range of the text's bytes.  A token-byte incidence matrix
has one row for each token and a 1 in the column of each byte it covers.  The
product of one tokenizer's matrix with the other's transpose has an entry for
each two tokens that share bytes, and its value is how many they share.  With
other columns the same product answers other questions: with only the last
byte of each token, which tokens end together; with the groups between two
common ends, which tokens belong to the same group.

The matrices of a batch of texts stand along the diagonal of one matrix, in
compressed sparse rows, and products go row by row (Gustavson's algorithm),
over all rows at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.runs import parts, within
from cohortlens.llm.stages import save

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 1 << 19  # characters of the texts that are aligned together, unless one alone is longer
LINK_BLOCK = 500_000  # links whose counts are looked up at once, unless one text has more
PAIR_BLOCK = 2_000_000  # id pairs whose counts one task holds at a time


@dataclass
class Csr:
    """A sparse matrix by rows: row i has the columns ``columns[starts[i]:starts[i + 1]]`` with their values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def covering(first: np.ndarray, last: np.ndarray, width: int) -> Csr:
    """One row for each token, with a 1 in every column from ``first`` to before ``last``."""
    columns = within(first, last - first)
    return Csr(np.concatenate(([0], np.cumsum(last - first))), columns, np.ones(len(columns), np.int64), width)


def transpose(matrix: Csr) -> Csr:
    order = np.argsort(matrix.columns, kind="stable")
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    starts = np.concatenate(([0], np.cumsum(np.bincount(matrix.columns, minlength=matrix.width))))
    return Csr(starts, rows[order], matrix.values[order], len(matrix.starts) - 1)


def product(left: Csr, right: Csr) -> Csr:
    """left x right: each entry of a left row brings in the right row of its column; entries of one place are added up."""
    sizes = np.diff(right.starts)[left.columns]
    at = within(right.starts[left.columns], sizes)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    values = np.repeat(left.values, sizes) * right.values[at]
    places = rows * right.width + right.columns[at]
    if len(places) and (np.diff(places) <= 0).any():
        order = np.argsort(places, kind="stable")
        places, values = places[order], values[order]
        new = np.flatnonzero(np.concatenate(([True], np.diff(places) > 0)))
        places, values = places[new], np.add.reduceat(values, new)
    rows, columns = np.divmod(places, max(1, right.width))
    return Csr(np.searchsorted(rows, np.arange(len(left.starts))), columns, values, right.width)


def entries(matrix: Csr) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry, by row."""
    return np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts)), matrix.columns


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the remaining bytes,
    in order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE tokenizer, from the text of its JSON file; special tokens count as plain text."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        alphabet, special = byte_alphabet(), {t["content"] for t in model["added_tokens"] if t["special"]}
        ranks = {bytes(alphabet[c] for c in entry): i for entry, i in model["model"]["vocab"].items() if entry not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes[i] = entry
        self.encode = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Pieces:
    """A sentencepiece tokenizer, from the content of its model file, which puts a space before the text itself."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.encode = lambda text: model.encode(text[1:])


@functools.lru_cache(maxsize=4)
def tokenizers(first: bytes, second: bytes) -> tuple[ByteLevel, Pieces, list[np.ndarray], list[np.ndarray]]:
    """Both tokenizers, each token's length in bytes, and each id written with every character that may follow it."""
    both = ByteLevel(first), Pieces(second)
    lengths = [np.array([len(b) for b in t.bytes], np.int64) for t in both]
    written = [np.array([[f"{i}{c}" for i in range(len(t.bytes))] for c in after], object) for t, after in zip(both, (",|", (",", ";", "")))]
    return *both, lengths, written


def tokens(text: str | None, tokenizer: ByteLevel | Pieces) -> list[int] | None:
    """Ids of a space and the text, or None if they don't spell exactly that."""
    ids = tokenizer.encode(" " + text)
    return ids if b"".join([tokenizer.bytes[i] for i in ids]) == (" " + text).encode() else None


def align_batch(texts: list[str | None], first: bytes, second: bytes, links: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Tokens, common ends and links of some texts: each a flat array, and where each text's part of it begins."""
    a, b, (length_a, length_b), _ = tokenizers(first, second)
    ids = [((x, y) if text and (x := tokens(text, a)) is not None and (y := tokens(text, b)) is not None else ([], [])) for text in texts]
    all_a, all_b = (np.array([i for pair in ids for i in pair[side]], np.int32) for side in (0, 1))
    end_a, end_b = np.cumsum(length_a[all_a]), np.cumsum(length_b[all_b])
    width = int(end_a[-1]) if len(end_a) else 0
    last_a, last_b = linked = entries(product(covering(end_a - 1, end_a, width), transpose(covering(end_b - 1, end_b, width))))
    if links == "overlap":
        linked = entries(product(covering(end_a - length_a[all_a], end_a, width), transpose(covering(end_b - length_b[all_b], end_b, width))))
    elif links == "group":
        group_a, group_b = np.searchsorted(last_a, np.arange(len(all_a))), np.searchsorted(last_b, np.arange(len(all_b)))
        linked = entries(product(covering(group_a, group_a + 1, len(last_a)), transpose(covering(group_b, group_b + 1, len(last_a)))))
    elif links != "end":
        raise ValueError(f"links is end, overlap or group, not {links}")
    from_a, from_b = (np.concatenate(([0], np.cumsum([len(pair[side]) for pair in ids], dtype=np.int64))) for side in (0, 1))
    ends, starts = np.searchsorted(last_a, from_a), np.searchsorted(linked[0], from_a)

    def places(values: np.ndarray, begun: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values - np.repeat(begun[:-1], np.diff(cuts)), cuts

    return {"ids_a": (all_a, from_a), "ids_b": (all_b, from_b), "ends_a": places(last_a, from_a, ends), "ends_b": places(last_b, from_b, ends),
            "links_a": places(linked[0], from_a, starts), "links_b": places(linked[1], from_b, starts),
            "id_pairs": (np.stack((all_a[linked[0]], all_b[linked[1]]), axis=1), starts)}


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, written: list[np.ndarray]) -> str:
    """The groups as text: ids within a side parted by commas, sides by a bar, groups by a semicolon."""
    after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    after_a[last_a], after_b[last_b] = 1, 1
    after_b[-1:] = 2
    tokens_in_order = np.empty(len(a) + len(b), object)
    # Before a token stand its own side's earlier tokens and the other side's tokens of earlier groups (for b, of its own group too).
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    tokens_in_order[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = written[0][after_a, a]
    tokens_in_order[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = written[1][after_b, b]
    return "".join(tokens_in_order.tolist())


def batches_of(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of bounded size, with the place of their first; a longer text stands alone."""
    begun, held, size = 0, [], 0
    for at, value in enumerate(texts):
        text = value.as_py()
        if held and size + len(text or "") > BATCH_CHARS:
            yield begun, held
            begun, held, size = at, [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield begun, held


ARRAYS = ["ids_a", "ids_b", "ends_a", "ends_b", "links_a", "links_b"]


def align(docs: DataFrame, byte_level_file: str, piece_file: str, links: str = "end",
          columns: tuple[str, ...] = ("ids_a", "ids_b", "ends_a", "ends_b", "links_a", "links_b", "groups")) -> DataFrame:
    """Both tokenizers' ids, their common ends, groups and links for every document: doc_id and the named columns.

    * ids_a, ids_b: token ids.
    * ends_a, ends_b: place (from 0) of the last token of every group; a group
      reaches from one byte where both tokenizers end a token to the next.
    * links_a, links_b: places of the tokens of every link.  ``links`` says
      which tokens are linked: those that ``end`` at the same byte, that
      ``overlap`` in any byte, or that share a ``group``.
    * id_pairs: the ids of every link's tokens, as bytes (32 bits each).
    * groups: the groups written as ``a1,a2|b1;a3|b2,b3``, and groups_sha256
      the digest of that, empty without tokens.

    A text that is missing, empty or not spelt exactly by both tokenizers has
    no tokens.  Every row gives one row, repeated ones too.  Both files are
    read here and sent along, so executors need no copy.
    """
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begun, texts in batches_of(batch.column("text")):
                found = align_batch(texts, *files, links)
                made = {n: pa.ListArray.from_arrays(pa.array(found[n][1], pa.int32()), pa.array(found[n][0], pa.int32())) for n in ARRAYS if n in columns}
                if "id_pairs" in columns:
                    pairs, cuts = found["id_pairs"]
                    made["id_pairs"] = pa.array([p.tobytes() for p in np.split(pairs.astype("<i4"), cuts[1:-1])], pa.binary())
                if {"groups", "groups_sha256"} & set(columns):
                    written = tokenizers(*files)[3]
                    each = zip(*(np.split(values, cuts[1:-1]) for values, cuts in (found[n] for n in ARRAYS[:4])))
                    groups = [write_groups(*text, written) for text in each]
                    made["groups"] = pa.array(groups if "groups" in columns else [None] * len(groups), pa.string())
                    made["groups_sha256"] = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[begun:begun + len(texts)], *[made[n] for n in columns]], ["doc_id", *columns])

    kinds = [f"{n} {'array<int>' if n in ARRAYS else 'binary' if n == 'id_pairs' else 'string'}" for n in columns]
    return docs.select("doc_id", "text").mapInArrow(work, ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *kinds]))


def linked_ids(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, pairs, starts) for parts of the batch: rows, all their id pairs as one number each, where each row's begin."""
    starts = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("id_pairs")).to_numpy(), dtype=np.int64))) // 8
    for first, last in parts(starts, LINK_BLOCK):
        ids = np.frombuffer(b"".join(batch.column("id_pairs")[first:last].to_pylist()), "<i4").astype(np.int64)
        yield first, last, ids[::2] << 32 | ids[1::2], starts[first:last + 1] - starts[first]


def count_pairs(linked: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold each id pair linked, and whether no other pair with the same second id has more.

    A pair is the first id times 2^32, plus the second.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, pairs, _ in linked_ids(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(pairs, return_counts=True)], ["pair", "n"])

    counts = save(linked.select("id_pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.expr("pair & 4294967295").alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))
    return counts.select("*", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def add_counts(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` with its links among ``counts`` added to its columns n_best and count_sum.

    ``counts`` has about ``PAIR_BLOCK`` rows at most, which every task gets as sorted arrays.
    """
    table = counts.select("pair", "n", "best").toArrow().sort_by("pair")
    known, n, best = (table.column(i).to_numpy() for i in range(3))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, pairs, starts in linked_ids(batch):
                at, part = np.minimum(np.searchsorted(known, pairs), len(known) - 1), batch.slice(first, last - first)
                found = known[at] == pairs
                for name, values in (("n_best", best[at] & found), ("count_sum", n[at] * found)):
                    sums = np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])
                    part = part.set_column(part.schema.get_field_index(name), name, pa.array(part.column(name).to_numpy() + sums))
                yield part

    return linked.mapInArrow(work, linked.schema)


def link_counts(docs: DataFrame, byte_level_file: str, piece_file: str, links: str = "end") -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    doc_id; n_a, n_b: tokens; n_groups: groups; n_links: links (see ``align``);
    n_best: links whose id pair is linked most often among all pairs with the
    same second id, ties included; count_sum: over the links, how often the
    corpus links their id pair; groups_sha256: see ``align``.  Every row gives
    one row; texts without tokens have zeros, and an empty table gives none.

    There can't be more id pairs than two vocabularies allow.  Their counts go
    to the tasks in blocks of bounded size, each in a pass of its own.
    """
    linked = save(align(docs, byte_level_file, piece_file, links, ("ids_a", "ids_b", "ends_a", "id_pairs", "groups_sha256")).select(
        "doc_id", *[F.size(c).cast("long").alias(n) for n, c in (("n_a", "ids_a"), ("n_b", "ids_b"), ("n_groups", "ends_a"))],
        "groups_sha256", "id_pairs", *[F.lit(0).cast("long").alias(n) for n in ("n_best", "count_sum")]), "links")
    counts = save(count_pairs(linked), "counted-pairs")
    blocks = -(-counts.count() // PAIR_BLOCK)
    for block in range(blocks):
        linked = add_counts(linked, counts.filter(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block))
        if block < blocks - 1:
            linked = save(linked, "counted-links")
    return linked.select("doc_id", "n_a", "n_b", "n_groups", F.expr("length(id_pairs) div 8").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
