import hashlib
import random
from itertools import product

import pytest

from txnwatch.llm import conversation_repair as cr

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string"


def brute_force(rows):
    """Cheapest edits by trying all of them, up to four inserted turns at each place."""
    faults, seen = [], set()
    for role, text in rows:
        stripped = text.strip(" \t\n\r\f\v")
        faults.append("b" if not stripped else "d" if (role, text) in seen else "" if stripped[-1] in ".!?" else "t")
        seen.add((role, text))
    best = {"": (0, "", ())}  # state by last role: cheapest (cost, audit, repaired)

    def allowed(last, role):
        return (role == "s" and last == "") or (role == "u" and last in ("", "s", "a")) or (role == "a" and last == "u")

    paths = [(0, "", (), "")]
    for (role, text), fault in [*zip(rows, faults), (("", ""), None)]:
        grown, layer = list(paths), paths
        for _ in range(4):
            layer = [(c + 2, a + "I", out + ((full, ""),), full[0]) for c, a, out, last in layer
                     for full in ("user", "assistant") if allowed(last, full[0])]
            grown += layer
        if fault is None:
            paths = grown
            break
        paths = [(c + 3, a + "D", out, last) for c, a, out, last in grown]
        if fault not in ("b", "d"):
            more = fault == "t"
            paths += [(c + more, a + "K", out + ((role, text),), role[0]) for c, a, out, last in grown if role and allowed(last, role[0])]
            paths += [(c + 2 + more, a + "R", out + ((full, text),), full[0]) for c, a, out, last in grown
                      for full in ("user", "assistant") if allowed(last, full[0])]
        least = min(p[0] for p in paths)
        paths = [p for p in paths if p[0] <= least + 8]
    cost, audit, out, _ = min((p for p in paths if p[3] in ("", "a")), key=lambda p: p[:2])
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


# Made-up turns: sound, cut off, blank and repeated ones.
KINDS = [("system", "Be brief."), ("user", "Why?"), ("user", "And th"), ("assistant", "So."), ("assistant", " "), ("tool", "42"), ("", "x.")]


def test_repairs_equal_brute_force(spark):
    rng, conversations = random.Random(2), [list(c) for n in range(3) for c in product(KINDS, repeat=n)]
    conversations += [[rng.choice(KINDS) for _ in range(rng.choice([3, 4, 5]))] for _ in range(60)]
    for number, turns in enumerate(conversations[60:]):
        turns[:] = [(role, text if rng.random() < 0.3 else f"{i} {text}") for i, (role, text) in enumerate(turns)]
    rows = [(i, t, role, text, "x") for i, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.range(len(conversations)).withColumnRenamed("id", "conv_id")
    found = {r["conv_id"]: r for r in cr.repaired_conversations(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert len(found) == len(conversations)
    for i, turns in enumerate(conversations):
        assert (found[i]["cost"], found[i]["audit"], found[i]["repaired_sha256"]) == brute_force(turns), turns


@pytest.mark.parametrize("length", [1, 2, 3, 7, 64, 1000])
def test_runs_cost_the_same_as_single_turns(length):
    for symbol in [("u", cr.SOUND), ("a", cr.TRUNCATED), ("s", cr.SOUND), ("", cr.BLANK)]:
        cost, audit = cr.cheapest_edits([(symbol, length), (("a", cr.SOUND), 1)])
        assert (cost, audit) == cr.cheapest_edits([(symbol, 1)] * length + [(("a", cr.SOUND), 1)])
        assert len(audit.replace("I", "")) == length + 1


def test_counts_and_odd_rows(spark):
    # Made-up turns with gaps, repeated rows and nulls.
    rows = [(1, 0, "user", "Hi.", ""), (1, 5, "user", "Hi.", ""), (1, 5, "user", "Hi.", ""), (1, 9, "assistant", "cut", ""),
            (None, None, None, None, ""), (2, None, "assistant", "A.", ""), (2, None, "user", "B.", "")]
    found = {r["conv_id"]: r for r in cr.repaired_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    first = found[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [7, 0, 2, 1, 2, 7, "KDDK"]
    assert (found[None]["blank"], found[None]["audit"], found[2]["gaps"]) == (1, "D", 0)
    empty = cr.repaired_conversations(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,)], "conv_id bigint")).collect()
    assert [(r["conv_id"], r["cost"], r["audit"], r["repaired_sha256"]) for r in empty] == [(4, 0, "", hashlib.sha256(b"").hexdigest())]
    assert cr.repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0
