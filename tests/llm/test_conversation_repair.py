"""Repairs against a plain search over all edit sequences. The chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from revspine.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, at int"
FORM = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str, bool, bool]]) -> tuple[int, str, list[str]]:
    """Cost, initials and lines of the best edits by uniform-cost search; turns are role, text, must go, truncated."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(turns) and FORM.fullmatch(roles):
            return cost, audit, list(lines)
        if (i, roles[-1:], len(roles) > 1) in seen:
            continue
        seen.add((i, roles[-1:], len(roles) > 1))
        steps = [(5, "I", i, r, f"{n}:") for r, n in (("u", "user"), ("a", "assistant"))]
        if i < len(turns):
            role, text, doomed, broken = turns[i]
            steps.append((2, "D", i + 1, "", None))
            if not doomed:
                steps.append((5 * broken, "K", i + 1, role[:1] if role[:1] in "sua" else "?", f"{role}:{text}"))
                steps += [(1 + 5 * broken, "R", i + 1, n[0], f"{n}:{text}") for n in ("user", "assistant")]
        for c, letter, j, r, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + r):
                heapq.heappush(queue, (cost + c, audit + letter, j, roles + r, lines + ((line,) if line else ())))


def expected(rows: list[tuple]) -> dict:
    """The report's columns for the turns of one conversation."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [t for t, *_ in rows if t is not None]
    cost, audit, lines = cheapest(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, **faults,
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def conversation(rng: random.Random, conv: int) -> list[tuple]:
    texts = ["Yes.", "No?", "Well", "  ", "", "Fine! ", "Ok.\n", None, "Grüß dich.", "so"]
    return [(conv, rng.choice([i, i, i, i + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts) if rng.random() < .6 else f"Line {i}.", "x", 1) for i in range(rng.randint(1, 9))]


def check(spark, rows: list[tuple]) -> None:
    found = {r["conv_id"]: r.asDict() for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id = {k: list(g) for k, g in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r[0])), key=lambda r: r[0])}
    assert found.keys() == by_id.keys()
    for conv, turns in by_id.items():
        assert found[conv] == {"conv_id": conv, **expected(turns)}, turns


def test_equals_searching_all_edits(spark):
    rng = random.Random(5)
    rows = [row for conv in range(300) for row in conversation(rng, conv)]
    check(spark, rows + [(None, 0, "user", "Hm.", None, None), (None, 1, "user", "Hm.", None, None)])


def test_segments_meet_as_one_conversation(spark, monkeypatch):
    """Cut everywhere, the conversation costs the same."""
    shift = F.shiftright
    monkeypatch.setattr(repair.F, "shiftright", lambda column, bits: shift(column, 1 if bits == 16 else bits))
    rng = random.Random(6)
    check(spark, [row for conv in range(80) for row in conversation(rng, conv)])


@pytest.mark.parametrize("turns", ["", "u", "suaUAxx--ss"])
def test_a_segments_sum_is_its_cheapest_path(turns):
    after = repair.END
    for turn in reversed(turns):
        after = repair.before(turn, after)
    assert repair.remaining([repair.through(turns)])[-1] == list(after) if turns else True


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
