"""Ranked search, shingle groups and token alignment against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import alignment, balltree, oddsketch

DOCS = "doc_id long, text string, n long, mark long, score long, item long, terms string, node long, ids_a string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(texts: list[str | None]) -> list[tuple]:
    """Rows with further columns whose names the operators use themselves."""
    return [(i, t, 1, 2, 3, 4, "x", 5, "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies at many distances, chains, odd characters, blanks and one long text."""
    rng = random.Random(3)
    made = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    found: list[str | None] = [None, "", "  \n", "Ünï-code ÉCOLE école 1,5", "one two", "One  two", "a b ▁ <0x41> <|endoftext|>", " ".join(rng.choices(made, k=20_000))]
    for _ in range(12):
        words = rng.choices(made, k=rng.choice([5, 30, 120]))
        for _ in range(8):
            found.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(made).upper()
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def best_documents(texts: list[str | None], items: dict, count: int) -> dict:
    """All scores of all documents, sorted."""
    bags = [Counter(TERM.findall(lower(t))) for t in texts]
    held, total = sum(bool(b) for b in bags), sum(sum(b.values()) for b in bags)
    df = Counter(t for b in bags for t in b)
    found = {}
    for item, own in items.items():
        asked, scores = {t for text in own for t in TERM.findall(lower(text))}, []
        for doc, bag in enumerate(bags):
            m = 10 + 90 * sum(bag.values()) * held // total
            score = sum(math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in asked & bag.keys())
            scores += [(-score, doc)] if score else []
        found[item] = [(doc, -s) for s, doc in sorted(scores)[:count]]
    return found


def test_search_finds_the_highest_scores(spark, docs, texts, empty, monkeypatch):
    items = {i: [t] for i, t in enumerate(texts[3:40:4])} | {900: [None], 901: ["zzz"], 902: [texts[9], texts[20]], None: [texts[30]]}
    table = spark.createDataFrame([(i, t, 1) for i, own in items.items() for t in own], "item_id long, text string, rank int")
    want = {item: found for item, found in best_documents(texts, items, 7).items() if found}
    for leaf, terms, size in ((balltree.LEAF, balltree.TREE_TERMS, balltree.ITEM_BYTES), (2, 300, 1500)):
        for name, value in (("LEAF", leaf), ("TREE_TERMS", terms), ("ITEM_BYTES", size)):
            monkeypatch.setattr(balltree, name, value)
        got: dict = {}
        for row in sorted(balltree.search(docs, table, 7).collect(), key=lambda r: r["rank"]):
            got.setdefault(row.item_id, []).append((row.doc_id, row.score))
            assert row["rank"] == len(got[row.item_id])
        assert got == want
    assert balltree.search(empty, table).collect() == [] == balltree.search(docs, table.limit(0)).collect()
    twice = balltree.search(docs.union(docs.filter("doc_id = 9")), table.filter("item_id = 902"), 2).collect()
    assert [r.doc_id for r in sorted(twice, key=lambda r: r["rank"])] == [9, 9]


def test_bounds_hold_for_every_document():
    rng = np.random.default_rng(1)
    starts = np.concatenate(([0], np.cumsum(rng.integers(1, 12, 500))))
    columns = np.concatenate([rng.choice(40, n, False) for n in np.diff(starts)])
    values = rng.integers(1, 10**10, len(columns))
    tree = balltree.BallTree(starts, columns, values, 40)
    full = np.zeros((500, 40), np.int64)
    full[np.repeat(np.arange(500), np.diff(starts)), columns] = values
    for _ in range(50):
        item = rng.choice(40, 6, False)
        scores, bounds = full[:, item].sum(axis=1), tree.bounds(item)
        assert all(scores[ball.rows].max() <= bounds[i] for i, ball in enumerate(tree.balls))


def components(texts: list[str | None], percent: int) -> tuple[list[int], list[int]]:
    """Set sizes and the smallest reachable document, comparing all pairs."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


def test_groups_match_all_pairs(spark, docs, texts, empty, monkeypatch):
    for chunk, sample in ((oddsketch.CHUNK, oddsketch.SAMPLE), (3, 40)):
        monkeypatch.setattr(oddsketch, "CHUNK", chunk)
        monkeypatch.setattr(oddsketch, "SAMPLE", sample)
        got = oddsketch.near_duplicates(docs).orderBy("doc_id").collect()
        sizes, roots = components(texts, 85)
        assert [r.n_shingles for r in got] == sizes and [r.component_id for r in got] == roots
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert oddsketch.near_duplicates(empty).collect() == []
    odd = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None), (8, "other words here")], "doc_id long, text string")
    assert Counter((r.doc_id, r.component_id) for r in oddsketch.near_duplicates(odd).collect()) == {(None, 7): 1, (7, 7): 2, (None, None): 1, (8, 8): 1}


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        a, b = rng.integers(0, 3, (7, 9)) * (rng.random((7, 9)) < 0.4), rng.integers(0, 3, (5, 9)) * (rng.random((5, 9)) < 0.4)
        rows = [alignment.Csr(np.concatenate(([0], np.cumsum((m > 0).sum(axis=1)))), np.nonzero(m)[1], m[m > 0], 9) for m in (a, b)]
        found = alignment.product(rows[0], alignment.transpose(rows[1]))
        full = np.zeros((7, 5), np.int64)
        full[alignment.entries(found)] = found.values
        assert (full == a @ b.T).all()


def plain_alignment(text: str | None, a: alignment.ByteLevel, b: alignment.Pieces, links: str) -> tuple[str, list[tuple[int, int]], tuple[list[int], list[int]]]:
    """Groups and linked places from byte ranges, token by token."""
    ids = [t.encode(" " + text) if text else [] for t in (a, b)]
    if any(b"".join(t.bytes[i] for i in own) != (" " + (text or "")).encode() for t, own in zip((a, b), ids)):
        return "", [], ([], [])
    ranges = []
    for t, own in zip((a, b), ids):
        ends = np.cumsum([len(t.bytes[i]) for i in own]).tolist()
        ranges.append(list(zip([0, *ends], ends)))
    common = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    inside = [[[i for i, (_, e) in enumerate(own) if before < e <= end] for own in ranges] for before, end in zip([0, *common], common)]
    groups = ";".join("|".join(",".join(str(ids[side][i]) for i in part[side]) for side in (0, 1)) for part in inside)
    if links == "group":
        linked = [(i, j) for left, right in inside for i in left for j in right]
    else:
        linked = [(i, j) for i, (s, e) in enumerate(ranges[0]) for j, (s2, e2) in enumerate(ranges[1]) if (e == e2 if links == "end" else s < e2 and s2 < e)]
    return groups, linked, (ids[0], ids[1])


@pytest.fixture(scope="module")
def files():
    return alignment.tokenizer_file("byte_bpe_50k.json"), alignment.tokenizer_file("piece_bpe_32k.model")


def test_alignment_matches_byte_ranges(spark, texts, files, monkeypatch):
    short = [t for t in texts if len(t or "") < 2000]
    docs = spark.createDataFrame(rows_of(short), DOCS)
    contents = [open(f, "rb").read() for f in files]
    a, b = alignment.ByteLevel(contents[0]), alignment.Pieces(contents[1])
    for links in ("end", "overlap", "group"):
        for row in alignment.align(docs, *files, links=links).collect():
            groups, linked, ids = plain_alignment(short[row.doc_id], a, b, links)
            assert (row.groups, list(zip(row.links_a, row.links_b)), (row.ids_a, row.ids_b)) == (groups, linked, ids)


def test_link_counts_match_a_plain_count(spark, texts, files, empty, monkeypatch):
    short = [t for t in texts if len(t or "") < 2000]
    docs = spark.createDataFrame(rows_of(short), DOCS)
    a, b = alignment.ByteLevel(open(files[0], "rb").read()), alignment.Pieces(open(files[1], "rb").read())
    known = [plain_alignment(t, a, b, "end") for t in short]
    pairs = [[(ids[0][i], ids[1][j]) for i, j in linked] for _, linked, ids in known]
    counts = Counter(p for own in pairs for p in own)
    most: Counter = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    want = [(len(ids[0]), len(ids[1]), groups.count(";") + bool(groups), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for (groups, _, ids), own in zip(known, pairs)]
    for block in (alignment.PAIR_BLOCK, len(counts) // 2):
        monkeypatch.setattr(alignment, "PAIR_BLOCK", block)
        got = alignment.link_counts(docs, *files).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got] == want
    assert alignment.link_counts(empty, *files).collect() == []
