"""Repairing conversations, against every possible repair of short ones. All
turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from sentinela.llm.chat_repair import Repair, repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(rows):
    """(cost, edits, turns) of all repairs with up to two inserts in each gap."""
    marks = faults(rows)
    gaps = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for fill in itertools.product(gaps, repeat=len(rows) + 1):
        for edits in itertools.product("KDua", repeat=len(rows)):
            cost, audit, turns = 0, "", []
            for i, edit in enumerate((*edits, None)):
                cost, audit = cost + 2 * len(fill[i]), audit + "I" * len(fill[i])
                turns += [(role, "") for role in fill[i]]
                if edit is None:
                    break
                if edit == "D":
                    cost, audit = cost + 3, audit + "D"
                    continue
                if marks[i] in ("blank", "duplicate"):
                    break
                role, text = rows[i]
                cost += (edit != "K") * 2 + (marks[i] == "truncated")
                audit += "K" if edit == "K" else "R"
                turns.append(({"u": "user", "a": "assistant"}.get(edit, role), text))
            else:
                continue
            if i == len(rows) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in turns)):
                yield cost, audit, turns


def conversations():
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", " "]
    texts = ["Hi.", "Hi.", "So?", "cut", " ", "", "x!\n"]
    for n in (0, 1, 1, 2, 2, 2, *([2] * 60), *([3] * 12)):
        yield [(rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_repairs_are_the_cheapest_of_all(spark):
    wanted, rows = {}, []
    for i, turns in enumerate(conversations()):
        rows += [(i, t, role, text, "x") for t, (role, text) in enumerate(turns)]
        cost, audit, repaired = min(every_repair(turns), key=lambda r: r[:2])
        if turns:
            wanted[i] = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(), repaired
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, seen string").repartition(4)
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_conversations(table).collect()}
    assert found == {i: w[:3] for i, w in wanted.items()}
    turns = {}
    for r in repaired_turns(table).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(turns[r.conv_id])
    assert turns == {i: w[3] for i, w in wanted.items() if w[3]}


def test_faults_are_counted(spark):
    rows = [
        ("a", None, "user", "No number."), ("a", 3, "user", "Hi."), ("a", 3, "user", "Hi."), ("a", 4, None, None),
        ("a", 7, "assistant", "cut off"), ("a", 9, "user", "Hi."), (None, 1, "user", "lost"),
    ]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    (row,) = repair_conversations(table).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (3, 1, 2, 1, 4)
    assert repair_conversations(table.where("false")).count() == 0


def test_long_conversations_hold_only_their_undecided_end():
    repair, written, most = Repair(), 0, 0
    for i in range(20_000):
        written += len(list(repair.add("user" if i % 2 == 0 else "assistant", f"{i}" * (i % 7), i % 7 == 0, i % 5 == 0)))
        most = max(most, len(repair.open))
    assert most < 10
    cost, rest = repair.end()
    assert written + len(rest) >= 20_000
