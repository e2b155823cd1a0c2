"""Repaired conversations against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from workpulse.llm import dialogues

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def expected(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The report on one conversation, turns in order, by trying every edit at every place."""
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        fault = "blank" if not text.strip(" \t\n\r\v\f") else "duplicate" if (role, text) in seen else ""
        fault = fault or ("" if text.strip(" \t\n\r\v\f")[-1] in ".!?" else "truncated")
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            faults[fault] += 1

    @cache
    def best(i: int, last: str, inserts: int = 3) -> tuple[int, str, tuple]:
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        steps = []
        other = "assistant" if last == "u" else "user"
        if inserts:
            steps.append((2, "I", other, "", i, inserts - 1))
        if i < len(rows):
            role, text, fault = rows[i]
            steps.append((3, "D", None, text, i + 1, 3))
            if fault in ("", "truncated"):
                extra = int(fault == "truncated")
                steps.append((2 + extra, "R", other, text, i + 1, 3))
                if role[:1] and role[:1] in FOLLOWS[last]:
                    steps.append((extra, "K", role, text, i + 1, 3))
        for cost, letter, role, text, after, left in steps:
            rest = best(after, role[0] if role else last, left)
            found.append((cost + rest[0], letter + rest[1], ((f"{role}:{text}",) if role else ()) + rest[2]))
        return min(found, default=(10**9, "", ()))

    cost, letters, lines = best(0, "")
    times = [t for t, _, _ in turns if t is not None]
    gaps = max(times) - min(times) + 1 - len(set(times)) if times else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("step", [1, 2, 64])
def test_reports_match_a_plain_search(spark, monkeypatch, step):
    monkeypatch.setattr(dialogues, "FIRST_STEP", step)
    draw = random.Random(step)
    texts = ["Hi.", "Well", "What? \n", "", " \t", "Yes!", "é中", "."]
    made = {}
    for conv in range(150):
        times = sorted(draw.sample(range(60), draw.choice((1, 3, 8, 20 if conv % 10 else 40))))
        made[conv] = [
            (t, draw.choice(("user", "assistant", "assistant", "system", "tool")), draw.choice(texts) if draw.random() < 0.4 else f"n{t}.")
            for t in times
        ]
        # An exact copy stands beside its turn.
        if conv % 3 == 0:
            made[conv].insert(1, made[conv][0])
        if conv % 7 == 0:
            made[conv].insert(0, (None, "user", "No time."))
    made[None] = [(5, "user", "Hello.")]
    rows = [(conv, *turn, "clash") for conv, turns in made.items() for turn in turns] + [(900, 1, None, None, ""), (901, None, None, "Ok.", "")]
    made |= {900: [(1, "", "")], 901: [(None, "", "Ok.")], 902: []}
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string")
    ids = spark.createDataFrame([(conv,) for conv in made] * 2, "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in dialogues.report_conversations(frame, ids).collect()}
    assert got == {conv: expected(turns) for conv, turns in made.items()}


def test_repaired_turns(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "Where?"), (2, 7, "tool", " ")]
    frame = spark.createDataFrame(turns, "conv_id int, turn long, role string, text string")
    got = [tuple(r) for r in dialogues.repair_conversations(frame).orderBy("conv_id", "position").collect()]
    assert got == [(1, 0, "K", "user", "Hi.", 1), (1, 1, "D", None, None, 2), (1, 2, "R", "assistant", "Where?", 1), (2, 0, "D", None, None, 1)]
    assert dialogues.repair_conversations(frame.limit(0)).count() == 0
    assert dialogues.report_conversations(frame.limit(0), frame.limit(0)).count() == 0
