"""Mixed sources: targets against direct arithmetic, and the laws of the rounding."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from workpulse.llm import mixing


def test_targets_stop_at_twice_the_size_and_share_the_rest(spark):
    sizes = {"b": 1000, "a": 30, "C": 500, None: 200, "é": 0, "zz": 400}
    frame = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    weights = dict(zip(["C", "a", "b", "zz", "é", None], (3, 1, 2, 3, 1, 2)))
    left, free, want = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        each = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        over = {s for s in free if each[s] >= 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    want |= each
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("group", [100_000, 20])
def test_sources_meet_their_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    draw = random.Random(4)
    rows = [(i, "w " * draw.choice((3, 40, 41, 90, 900)), "hot" if i % 3 else draw.choice(("b", "c", None)), 1.5) for i in range(900)]
    rows += [(1000, None, "b", 0.0), (1001, "", "empty", 0.0), (1002, "one", "é", 0.0), (None, "no id", "b", 0.0), (5, "again", "b", 0.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    found = mixing.mix_sources(frame).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(frame.repartition(7)).collect()))
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i or -1, len((t or "").split())) for i, t, _, _ in rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        taken[r.target] += r.taken
        largest[r.target] = max(largest[r.target], r.size)
    assert all(abs(taken[t] - t) <= largest[t] for t in taken)
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_every_document_keeps_its_expected_share():
    draw, total, runs = random.Random(5), defaultdict(float), 4000
    sizes = [1, 5, 5, 20, 3]
    for _ in range(runs):
        rows = [{"row": i, "size": n, "copies": 0, "fraction": 0.3, "draw": draw.random()} for i, n in enumerate(sizes)]
        found = list(mixing.pair_up(iter(rows)))
        assert sum((r["copies"] + r["fraction"]) * r["size"] for r in found) == pytest.approx(0.3 * sum(sizes))
        assert all(r["fraction"] == 0 for r in found[:-1])
        for r in found:
            total[r["row"]] += r["copies"] + r["fraction"]
    assert all(abs(total[i] / runs - 0.3) < 0.03 for i in range(len(sizes)))
