"""Recovering who speaks in plain-text transcripts, and writing them as chat turns.

A hidden Markov model reads a transcript line by line.  Its states are the
roles, each either beginning a turn or going on with it.  Of a line it sees the
speaker marker ("User:", "[bot]", "Mary Ann:", or none), its length, whether it
asks something and whether a blank line is above it.  Of the marker it sees the
word, which helps if training had it, and what holds for any name: whether it
is the first, second or a later one of this text, whether the last marker was
the same, and whether it comes again.  The model is counted from transcripts
whose roles are known.  The Viterbi path gives each line its role, so turns
without a marker are recovered from their neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
WORD = r"[^\W_][\w.']{0,15}"
MARKER = re.compile(rf"\s*[\[(<*#]{{0,3}}\s*({WORD}(?: {WORD}){{0,2}})\s*[\])>*]{{0,3}}\s*(?:[:>|](?!//)|-(?= )|(?<=[\])>*]))\s*")
SPEAKER_SHARE = 0.01  # of the turns of one role that begin with a marker, for it to name a speaker
TURN = "<|{role}|>\n{text}<|end|>\n"
TURN_MARK = re.compile(rf"<(\\*)\|(?=(?:{'|'.join(ROLES)}|end)\|>)")


def written_marker(line: str) -> str:
    """The speaker marker of a line as it is written, without spaces and in lower case; empty if there is none."""
    marker = MARKER.match(line)
    return "".join(marker[0].lower().split()) if marker else ""


def features(lines: list[str]) -> list[tuple[tuple[str, str], ...]]:
    """What the model sees of each line that isn't blank: (kind, value) pairs."""
    markers = [written_marker(line) for line in lines]
    often, places = Counter(markers), {m: i for i, m in enumerate(dict.fromkeys(m for m in markers if m))}
    seen, blank, last = [], False, ""
    for line, marker in zip(lines, markers):
        if not line.strip():
            blank = True
            continue
        seen.append((("marker", marker), ("place", str(min(places[marker], 2)) if marker else ""),
                     ("again", f"{marker == last} {often[marker] > 1}" if marker else ""), ("length", str(len(line).bit_length())),
                     ("asks", str(line.rstrip().endswith("?"))), ("blank", str(blank))))
        blank, last = False, marker or last
    return seen


@dataclass
class Model:
    start: np.ndarray  # log probabilities of the first state
    step: np.ndarray  # of each next state
    seen: dict[tuple[str, str], np.ndarray]  # of each feature value by state
    speakers: frozenset[str]  # markers that name a speaker, as ``written_marker`` gives them

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most probable (role, begins a turn) of every line that isn't blank."""
        # A value that training didn't have says nothing about the state.
        logs = [sum((self.seen[f] for f in found if f in self.seen), np.zeros(len(STATES))) for found in features(lines)]
        if not logs:
            return []
        best, back = self.start + logs[0], []
        for log in logs[1:]:
            paths = best[:, None] + self.step
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + log
        state = int(best.argmax())
        path = [state]
        for came in reversed(back):
            state = int(came[state])
            path.append(state)
        return [STATES[s] for s in reversed(path)]


def fit(examples: Iterable[tuple[list[str], list[str], list[bool]]]) -> Model:
    """A model from (lines, roles, begins) of transcripts; roles and begins have an entry for each line that isn't blank.

    A marker names a speaker if it begins at least two turns and
    ``SPEAKER_SHARE`` of the marked turns of a role; a word that happens to
    stand before a colon or hyphen is rarer.
    """
    number = {state: i for i, state in enumerate(STATES)}
    start, step = np.full(len(STATES), 0.1), np.full((len(STATES), len(STATES)), 0.01)
    counts: dict[tuple[str, str], Counter] = {}
    markers: dict[str, Counter] = {role: Counter() for role in ROLES}
    for lines, roles, begins in examples:
        states = [number[(role, bool(new))] for role, new in zip(roles, begins)]
        start[states[:1]] += 1
        np.add.at(step, (states[:-1], states[1:]), 1)
        for line, role, new in zip((x for x in lines if x.strip()), roles, begins):
            if new and (marker := written_marker(line)):
                markers[role][marker] += 1
        for state, found in zip(states, features(lines)):
            for feature in found:
                counts.setdefault(feature, Counter())[state] += 1
    for i, (role, begins) in enumerate(STATES):  # no turn goes on that hasn't begun
        for j, (after, new) in enumerate(STATES):
            if not new and after != role:
                step[i, j] = 1e-12
        if not begins:
            start[i] = 1e-12
    totals = {kind: np.ones(len(STATES)) for kind, _ in counts}
    tables = {f: np.array([c[i] for i in range(len(STATES))], float) + 0.01 for f, c in counts.items()}
    for (kind, _), table in tables.items():
        totals[kind] += table
    speakers = frozenset(m for c in markers.values() for m, n in c.items() if n >= max(2, SPEAKER_SHARE * c.total()))
    return Model(np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                 {f: np.log(t / totals[f[0]]) for f, t in tables.items()}, speakers)


def turns(text: str | None, model: Model) -> list[tuple[str, str]]:
    """(role, text) of every turn, without the markers that name its speaker; blank lines stay within a turn.

    A marker names a speaker if the model has learnt it or if it begins several
    turns of this text, all of one role.
    """
    lines = (text or "").split("\n")
    roles = iter(model.roles(lines))
    found: list[tuple[str, list[str]]] = []
    for line in lines:
        if not line.strip():
            if found:
                found[-1][1].append(line)
            continue
        role, begins = next(roles)
        if begins or not found:
            found.append((role, [line]))
        else:
            found[-1][1].append(line)
    begun = Counter((written_marker(said[0]), role) for role, said in found)
    sides = Counter(marker for marker, _ in begun)
    result = []
    for role, said in found:
        marker = written_marker(said[0])
        if marker and (marker in model.speakers or (begun[marker, role] > 1 and sides[marker] == 1)):
            said[0] = said[0][MARKER.match(said[0]).end():]
        while said and not said[-1].strip():
            said.pop()
        result.append((role, "\n".join(said[1:] if said and not said[0].strip() else said)))
    return result


def written_turn(role: str, text: str) -> str:
    """A turn in canonical form; turn marks within its text get a backslash, so that no text can begin or end a turn."""
    return TURN.format(role=role, text=TURN_MARK.sub(r"<\1\\|", text))


def fit_transcripts(known: DataFrame, sample: int = 500) -> Model:
    """A model from at most ``sample`` rows of ``known``, chosen by a hash: lines, roles and begins (arrays)."""
    chosen = known.orderBy(F.xxhash64("lines")).limit(sample).select("lines", "roles", "begins").collect()
    return fit((r["lines"], r["roles"], r["begins"]) for r in chosen)


def chat_turns(transcripts: DataFrame, model: Model, text: str = "transcript") -> DataFrame:
    """``transcripts`` with ``roles`` (array, one per turn), ``n_turns`` (int) and ``chat``: the turns in canonical form.

    Columns of these names that were there before are replaced.  A null or
    blank transcript has no turns and an empty chat; repeated rows get equal
    results.
    """
    @F.arrow_udf("struct<roles: array<string>, chat: string>")
    def parsed(texts: pa.Array) -> pa.Array:
        found = [turns(t.as_py(), model) for t in texts]
        return pa.array([{"roles": [role for role, _ in f], "chat": "".join(written_turn(*turn) for turn in f)} for f in found],
                        pa.struct([("roles", pa.list_(pa.string())), ("chat", pa.string())]))
    return (transcripts.withColumn("_parsed", parsed(F.col(text))).withColumn("roles", F.col("_parsed.roles"))
            .withColumn("n_turns", F.size("roles")).withColumn("chat", F.col("_parsed.chat")).drop("_parsed"))
