"""Repeated paragraphs against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from workpulse.llm import paragraphs
from tests.llm.test_near_duplicates import direct_groups


def grams(line: str) -> frozenset:
    words = line.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


@pytest.mark.parametrize("block", [1000, 3])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(paragraphs, "BLOCK", block)
    draw = random.Random(9)
    base = [[f"w{draw.randrange(400)}" for _ in range(90)] for _ in range(6)]
    rows = []
    for i in range(50):
        lines = ["short line"]
        for _ in range(draw.randint(0, 3)):
            words = list(draw.choice(base))
            for _ in range(draw.choice((0, 1, 2, 3))):
                words[draw.randrange(90)] = f"x{draw.randrange(99)}"
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines), "clash"))
    rows += [(90, None, ""), (91, "", ""), (92, "\n" * 5000 + " ".join(base[0]), ""), (93, "é " * 30, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string")
    places = {}
    for i, text, _ in rows:
        at = 0
        for line in (text or "").split("\n"):
            if len(line.split()) >= 20:
                places[i, at] = grams(line)
            at += len(line) + 1
    near = lambda a, b: len(places[a] & places[b]) >= 0.8 * len(places[a] | places[b])
    groups = direct_groups(sorted(places), near)
    sizes = list(groups.values())
    want = {(*p, *g, p != g) for p, g in groups.items() if sizes.count(g) > 1}
    got = paragraphs.repeated_paragraphs(frame).collect()
    assert {(r.doc_id, r.start, r.kept_doc_id, r.kept_start, r.removed) for r in got} == want and len(got) == len(want)


def test_empty_table_and_band_count(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert paragraphs.repeated_paragraphs(empty).count() == 0
    assert 1 - (1 - 0.8**4) ** paragraphs.band_count() >= 0.999


def test_passages_are_found_inside_longer_lines_and_over_short_ones(spark):
    draw = random.Random(3)
    prose = lambda n: [f"中{draw.randrange(10**6)}" for _ in range(n)]
    passage, tail = prose(54), prose(60)
    near = passage[:27] + ["other"] + passage[28:]
    wrapped = "\n".join(" ".join(passage[i : i + 9]) for i in range(0, 54, 9))
    line = lambda words: " ".join(prose(100) + words + prose(100))
    texts = [line(passage), line(passage).upper(), "\n".join([line([]), wrapped, line([])]), line(near), line([]),
             " ".join(prose(80) + tail + prose(70) + tail), "same " * 30, None, "", " ".join(passage[:20] + prose(90))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.kept_doc_id, r.kept_start, r.removed) for r in paragraphs.repeated_text(frame).collect()}
    def row(i, first, last, kept, kept_word, removed, at=0):
        start = texts[i].lower().index(first, at)
        return i, start, texts[i].lower().index(last, start) + len(last), kept, texts[kept].index(kept_word), removed
    first, last = passage[0], passage[-1]
    want = {row(i, first, last, 0, first, i > 0) for i in (0, 1, 2, 3)}
    again = texts[5].rindex(tail[0])
    want |= {row(5, tail[0], tail[-1], 5, tail[0], False), row(5, tail[0], tail[-1], 5, tail[0], True, again)}
    assert got == want
