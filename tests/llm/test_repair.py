"""Conversation repair against a search over all edits, and digests against plain Python. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ledgerline.llm import alignment
from ledgerline.llm.repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WANTED = re.compile("(s?(ua)+)?")


def search(rows: str) -> tuple[int, str]:
    """Cheapest edits, tried in order of their cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, out = heapq.heappop(heap)
        if not re.fullmatch("s?(ua)*u?", out) or (edits, out) in seen:
            continue
        seen.add((edits, out))
        if i == len(rows) and WANTED.fullmatch(out):
            return cost, edits
        heap_add = [(cost + 2, edits + "I", i, out + r) for r in "ua"]
        if i < len(rows):
            row = rows[i]
            heap_add.append((cost + 3, edits + "D", i + 1, out))
            if row != "x":
                stays = cost + row.isupper()
                heap_add.append((stays, edits + "K", i + 1, out + row.lower()))
                heap_add += [(stays + 2, edits + "R", i + 1, out + r) for r in "ua" if r != row.lower()]
        for step in heap_add:
            heapq.heappush(heap, step)


@pytest.mark.parametrize("length", [1, 2, 8])
def test_cheapest_edits(length, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH", length)
    alignment.stretch.cache_clear()
    rng = random.Random(length)
    for _ in range(150):
        rows = "".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randint(0, 5)))
        assert alignment.cheapest(rows) == search(rows), rows
    alignment.stretch.cache_clear()


def plain(rows):
    """The whole result of one conversation's (turn, role, text) rows, straight from the rules."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    letters, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = search(letters)
    left, out = list(rows), []
    for edit in audit:
        wanted = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((wanted, ""))
            continue
        _, role, text = left.pop(0)
        if edit != "D":
            out.append((role if edit == "K" else wanted, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def test_repair_follows_the_rules(spark):
    rng = random.Random(5)
    texts = ["Hello there.", "What now?", "cut off in the", "", " \t", None, "Yes!", "Ends well. \n", "Ends well."]
    held = {c: [(rng.choice([None, 0, 1, 2, 3, 4, 9]), rng.choice(["user", "assistant", "system", "user", "assistant", None, "tool", ""]),
                 rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in [*range(60), None]}
    rows = [(c, *r, "own") for c, turns in held.items() for r in turns]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: plain(r) for c, r in held.items()} and len(got) == len(held)


def test_long_conversation_and_empty_tables(spark):
    talk = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}.", "own") for i in range(1, 4001)]
    turns = spark.createDataFrame(talk, SCHEMA)
    [row] = repair_conversations(turns).collect()
    assert (row.cost, row.audit, row.gaps, row.illegal) == (0, "K" * 4000, 0, 0)
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    [row] = repair_conversations(none, turns).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
