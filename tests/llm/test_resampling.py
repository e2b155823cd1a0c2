"""Importance resampling against a direct calculation."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from workpulse.llm import resampling


def features(text: str | None, longest: int) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_match_direct_calculation(spark, longest):
    draw = random.Random(longest)
    word = lambda: draw.choice(["Über", "x1", "CAT", "dog", "中文", "a-b", "it's", "_", "\x00", "end."])
    rows = [(i, draw.choice((" ", "\n", ", ")).join(word() for _ in range(draw.randint(0, 60))), "clash") for i in range(300)]
    rows += [(300, None, ""), (301, "", ""), (302, rows[5][1], ""), (None, "no id", ""), (303, "ab " * 5000, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    target = spark.createDataFrame([("dog cat dog CAT",), (None,), ("Über 中文",)], "text string")
    source, wanted = Counter(), Counter()
    bucket = lambda f: crc32(f.encode()) % 500
    for _, text, _ in rows:
        source.update(map(bucket, features(text, longest)))
    for text in ("dog cat dog CAT", "Über 中文"):
        wanted.update(map(bucket, features(text, longest)))
    s, t = source.total() + 500, wanted.total() + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    want, long_enough = {}, []
    for i, text, _ in rows:
        found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [len(found), weight, score, None]
        if len(features(text, 1)) >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: len(long_enough) // 10], 1):
        want[i][3] = rank
    got = resampling.resample(frame, target, longest, 500).collect()
    assert {r.doc_id: list(r[1:]) for r in got} == want and len(got) == len(rows)


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert resampling.resample(frame.limit(0), frame).count() == 0
    assert [r["rank"] for r in resampling.resample(frame, frame.limit(0)).collect()] == [None]
