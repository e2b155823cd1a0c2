"""Language-model scores against direct counts, and the gain on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from workpulse.llm import language_model as lm


def test_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_DOCUMENTS", 37)
    draw = random.Random(10)
    follow = {f"w{i}": [f"w{draw.randrange(200)}" for _ in range(3)] for i in range(200)}
    rows = []
    for i in range(400):
        words = ["w1"]
        for _ in range(draw.randint(0, 120)):
            words.append(draw.choice(follow[words[-1]]))
        rows.append((i, " ".join(words).upper() if i % 9 == 0 else "\n".join(words), 1))
    rows += [(500, None, 1), (501, "", 1), (502, "É new", 1), (502, "É new", 1), (503, "w1 " * 20000, 1)]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _, _ in rows}
    split = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t, _ in rows if not held[i] for w in split(t))
    total = sum(counts.values())
    frame = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = lm.score_documents(frame).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in rows)
    found = {r.doc_id: r for r in got}
    for i, text, _ in rows:
        r, tokens = found[i], split(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(tokens), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0
    longer = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in longer) > 0.5 * sum(r.base_score for r in longer)
    assert lm.score_documents(frame.limit(0)).count() == 0


def test_scores_match_direct_calculation(spark, monkeypatch):
    learned, learn = [], lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda *cells: learned.append(learn(*cells)) or learned[-1])
    monkeypatch.setattr(lm, "PART_DOCUMENTS", 11)
    draw = random.Random(12)
    rows = [(i, " ".join(f"w{int(draw.expovariate(0.1))}" for _ in range(draw.randint(0, 50)))) for i in range(90)]
    trained = [text.split() + ["<end>"] for i, text in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    words = Counter(w for text in trained for w in text)
    pairs = Counter(pair for text in trained for pair in zip(["<start>", *text], text))
    seen = Counter({"<start>": len(trained), **words})
    got = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        tokens, want = text.split() + ["<end>"], 0.0
        for before, word in zip(["<start>", *tokens], tokens):
            mix = learned[0][seen[before].bit_length()]
            estimates = (pairs[before, word] / max(seen[before], 1), words[word] / words.total(), 1 / (len(words) + 1))
            want += math.log10(sum(m * e for m, e in zip(mix, estimates)))
        assert got[i] == pytest.approx(want)


def test_held_out_texts_do_not_shape_the_model(spark):
    draw = random.Random(4)
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    own = [(i, " ".join(f"w{draw.randrange(40)}" for _ in range(60))) for i in range(80)]
    other = [(i, "w1 w2 unseen " * 30 if held(i) else text) for i, text in own]
    one, two = (
        {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        for rows in (own, other)
    )
    assert all(one[i] == pytest.approx(two[i], rel=1e-12) for i in one if not held(i))


def test_weights_follow_the_better_estimate():
    cells = np.array([[3, 0.5, 0.001, 90], [3, 0.0, 0.01, 10], [0, 0.0, 0.01, 50]])
    weights = lm.learn_weights(cells, 1e-5)
    assert weights[3, 0] > 0.8 and weights[0, 0] < 1e-6 and np.allclose(weights.sum(axis=1), 1)
