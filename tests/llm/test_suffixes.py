"""Removal of repeated strings against a direct search, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from workpulse.llm import suffixes


def direct(rows: list[tuple[int, str | None]]) -> set[tuple]:
    seen, out = set(), set()
    for number, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            window = raw[s : s + 100]
            if window in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.add((number, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed: int) -> list[tuple[int, str | None]]:
    draw = random.Random(seed)
    blocks = ["".join(draw.choices("abcdé \n", k=draw.choice((60, 99, 130, 400)))) for _ in range(8)]
    rows = [(i, "".join(draw.choices(blocks, k=draw.randint(0, 5))) + "".join(draw.choices("xyz", k=50))) for i in range(60)]
    rows += [(i + 100, rows[3][1]) for i in range(6)] + [(200, None), (201, ""), (202, "ab" * 700), (203, "b" * 300), (204, "a" * 100)]
    rows += [(205, "b" * 301), (206, "ab" * 90 + "é" + "ab" * 90), (207, "\0" * 250), (208, "q" + "\0" * 150)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_direct_search(spark, seed):
    rows = made_up(seed)
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(5)
    got = suffixes.remove_repeats(frame).collect()
    assert {tuple(r) for r in got} == direct(rows) and len(got) == len(rows)
    assert suffixes.remove_repeats(frame.limit(0)).count() == 0


def test_small_shards_and_chunks_change_nothing(monkeypatch):
    rows = [(i, (text or "").encode()) for i, text in made_up(4)]
    sizes = []
    whole = suffixes.repeated_windows
    monkeypatch.setattr(suffixes, "repeated_windows", lambda pieces: sizes.append(sum(map(len, pieces))) or whole(pieces))

    def spans() -> set[int]:
        document, start, windows, anchor, _ = suffixes.document_regions([raw for _, raw in rows])
        order = np.lexsort((start, document, anchor))
        document, start, windows, anchor = (c[order] for c in (document, start, windows, anchor))
        part, parts = suffixes.parts_of_anchors(anchor, windows)
        cut = [
            (int(a), int(p), int(n), int(d), int(s), rows[d][1][s : s + w + 99])
            for a, p, n, d, s, w in zip(anchor, part, parts, document, start, windows)
        ]
        found = list(suffixes.compare_regions(iter(cut)))
        kept = sorted((a, r, p, h, at) for *_, a, p, r, h, at in found if a is not None)
        merged = list(suffixes.merge_parts(iter(kept)))
        removed = [f[:3] for f in found if f[3] is None] + merged
        return {(d, s + k) for d, s, n in removed for k in range(n)}, len(merged)

    seen, want = set(), set()
    for d, (_, raw) in enumerate(rows):
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                want.add((d, s))
            seen.add(raw[s : s + 100])
    assert spans() == (want, 0)
    # An array that is full takes no further anchor, and an anchor with more text is spread over several arrays.
    sizes.clear()
    monkeypatch.setattr(suffixes, "SHARD", 900)
    got, merged = spans()
    # A region has at most 77 windows.
    assert got == want and merged > 0 and max(sizes) <= 2 * (900 + 176)
    monkeypatch.setattr(suffixes, "CHUNK", 300)
    assert spans()[0] == want


def test_anchors_in_several_parts_in_spark(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD", 500)
    rows = made_up(6)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in suffixes.remove_repeats(frame).collect()} == direct(rows)


def test_suffix_array_and_prefixes():
    draw = np.random.default_rng(3)
    text = draw.integers(97, 99, 900).astype(np.uint8)
    text[300:600] = text[:300]
    order, _ = suffixes.suffix_array(text)
    raw = text.tobytes()
    assert [raw[i : i + 100] for i in order] == sorted(raw[i : i + 100] for i in range(900))
    inner = order[order <= 800]
    shared = suffixes.common_prefixes(text, inner, np.array([0]), np.array([801]))
    for k in range(1, len(inner)):
        a, b = raw[inner[k - 1] :][:100], raw[inner[k] :][:100]
        assert shared[k] == next((i for i in range(100) if a[i] != b[i]), 100)
