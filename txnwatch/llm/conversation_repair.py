"""Cheapest repair of damaged conversations, by a run-length dynamic programme.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant turn.
Four states say what was written last: nothing, a system, a user or an assistant turn.  Each
kind of damaged turn has a matrix of the cost to get from one state to another (in min-plus algebra), and
a run of equal turns has its power, taken from cached squares.  The costs at the ends of the runs then tell, turn by turn,
which edits are the cheapest.

Turns pass through the tasks in order: once as symbols to find the edits, and once more with their
texts to write the result.  A task holds the symbols of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.session import run_folder

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED, SOUND = range(4)
_LAST = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")
_NEVER = 1 << 60
_STATES = range(4)
_NEXT = (2, 2, 3, 2)  # state after a written turn that alternates: 2 user, 3 assistant
_CLOSING = (0, 4, 2, 0)  # cost of the inserted turns that complete a conversation
_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_ROLES = {2: "user", 3: "assistant"}
Symbol = tuple[str, int]  # initial of the role, fault


def fault_of(text: str) -> int:
    """Fault of a text by itself."""
    last = _LAST.search(text[-200:]) or _LAST.search(text)
    return BLANK if last is None else SOUND if last[0] in ".!?" else TRUNCATED


def edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """``(edit, next state, cost)`` of what may happen to a turn, in the order of the letters."""
    initial, fault = symbol
    yield DELETE, state, COSTS[DELETE]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if (initial, state) in _KEPT:
            yield KEEP, _KEPT[initial, state], COSTS[KEEP] + more
        yield REROLE, _NEXT[state], COSTS[REROLE] + more


def _product(a, b):
    """Min-plus product of two cost matrices."""
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


@lru_cache(maxsize=None)
def _power(symbol: Symbol, exponent: int):
    """Costs from state to state over 2 ** exponent turns of one kind, with turns inserted before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    inserted = [[0 if i == j else _NEVER for j in _STATES] for i in _STATES]
    taken = [[_NEVER] * 4 for _ in _STATES]
    for i in _STATES:
        state = i
        for turns in range(1, 4):
            state = _NEXT[state]
            inserted[i][state] = min(inserted[i][state], turns * COSTS[INSERT])
        for _, after, cost in edits(symbol, i):
            taken[i][after] = min(taken[i][after], cost)
    return _product(inserted, taken)


def _before(symbol: Symbol, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a run, given those after it."""
    exponent = 0
    while length:
        if length & 1:
            matrix = _power(symbol, exponent)
            after = tuple(min(matrix[i][j] + after[j] for j in _STATES) for i in _STATES)
        length, exponent = length >> 1, exponent + 1
    return after


@lru_cache(maxsize=1 << 16)
def _step(symbol: Symbol, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before one turn, and the cheapest edits from each state: least letters first."""
    before, choices = _before(symbol, 1, after), []
    for start in _STATES:
        state, letters = start, ""
        while True:
            ways = [(edit, then) for edit, then, cost in edits(symbol, state) if cost + after[then] == before[state]]
            if COSTS[INSERT] + before[_NEXT[state]] == before[state]:
                ways.append((INSERT, _NEXT[state]))
            edit, state = min(ways)
            letters += edit
            if edit != INSERT:
                break
        choices.append((letters, state))
    return before, tuple(choices)


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of the given runs; of equally cheap ones the first in ASCII order."""
    ends = [_CLOSING]
    for symbol, length in reversed(runs):
        ends.append(_before(symbol, length, ends[-1]))
    cost, state, audit = ends.pop()[0], 0, []
    for (symbol, length), after in zip(runs, reversed(ends)):
        # The costs inside the run.  They are kept relative to their least, so that long runs meet known steps.
        steps = []
        for _ in range(length):
            low = min(after)
            after, choices = _step(symbol, tuple(c - low for c in after))
            steps.append(choices)
        for choices in reversed(steps):
            letters, state = choices[state]
            audit.append(letters)
    audit.append(INSERT * (_CLOSING[state] // COSTS[INSERT]))
    return cost, "".join(audit)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = "conv_id bigint, " + ", ".join(f"{name} bigint" for name in _COUNTS) + ", audit string"


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation, one after another."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and edits of every conversation."""
    out = []
    for conv_id, rows in _groups(batches):
        counts, runs, seen, illegal = [0] * 4, [], set(), 0
        first = last = previous = None
        distinct = 0
        for _, is_turn, turn, role, text in rows:
            if not is_turn:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            fault = fault_of(text)
            if fault != BLANK and digest in seen:
                fault = DUPLICATE
            seen.add(digest)
            counts[fault] += 1
            initial = role[:1]
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            symbol = (initial if initial in ("s", "u", "a") else "", fault)
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        cost, audit = cheapest_edits(runs)
        out.append((conv_id, last - first + 1 - distinct if distinct else 0, *counts[:3], illegal, cost, audit))
        if len(out) == 1000:
            yield _batch(out, _PLAN)
            out = []
    if out:
        yield _batch(out, _PLAN)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"bigint": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], [name for name, _ in fields])


def _written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every repaired conversation.  The edits come as the first row of each."""
    out = []
    for conv_id, rows in _groups(batches):
        audit = next(rows)[4]
        digest, state, at, first = hashlib.sha256(), 0, 0, True

        def write(role, text):
            nonlocal first
            digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
            first = False

        for _, _, _, role, text in rows:
            while audit[at] == INSERT:
                state, at = _NEXT[state], at + 1
                write(_ROLES[state], "")
            if audit[at] == KEEP:
                state = _KEPT[role[:1], state]
                write(role, text)
            elif audit[at] == REROLE:
                state = _NEXT[state]
                write(_ROLES[state], text)
            at += 1
        for _ in audit[at:]:
            state = _NEXT[state]
            write(_ROLES[state], "")
        out.append((conv_id, digest.hexdigest()))
        if len(out) == 1000:
            yield _batch(out, "conv_id bigint, repaired_sha256 string")
            out = []
    if out:
        yield _batch(out, "conv_id bigint, repaired_sha256 string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``(conv_id, turn, role, text)``.

    Turns are taken in order, those without a number first, and equal numbers by role and text.  A turn is blank,
    repeats an earlier role and text, or is truncated (its last character ends no sentence); the first of these counts.
    Keeping a turn is free, another role costs 2, deleting 3 and an inserted empty turn 2.
    Blank and repeated turns must go, and a truncated one that stays costs 1.

    ``conversations`` may name further ids in ``conv_id`` that have no turns left; they get zeros.  Null roles and texts count
    as one space, and turns without ``conv_id`` are one conversation.  ``audit`` holds the letters of the edits in
    order (Keep, Rerole, Delete, Insert), and ``repaired_sha256`` is the digest of the lines ``role:text``.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    in_order = lambda df: df.repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "text")
    header = lambda df, text: df.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), text.alias("text"))
    all_rows = rows if conversations is None else rows.union(
        header(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), F.lit("")))
    path = run_folder(turns.sparkSession, "conversation-repair")
    in_order(all_rows).mapInArrow(_plans, _PLAN).write.parquet(path)
    plans = turns.sparkSession.read.parquet(path)
    digests = in_order(header(plans, F.col("audit")).union(rows)).mapInArrow(_written, "conv_id bigint, repaired_sha256 string")
    same = plans["conv_id"].eqNullSafe(digests["conv_id"])
    return plans.join(digests, same).select(plans["conv_id"], *_COUNTS, "audit", "repaired_sha256")
