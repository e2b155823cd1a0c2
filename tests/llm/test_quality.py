"""Text statistics against a direct count, and the learned rules on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from workpulse.llm import quality


def direct(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


ODD = [None, "", " \n\t", "a", "a b", "a a a", "a b c a b c", "x\n x\nx\n\nx", "é é # <|>\r\nb\x0bc", "a " * 5000, "😀 " * 60]


def test_statistics_match_a_direct_count(spark):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices(["a", "b", "C", " ", "\n", "%"], k=n)) for n in range(5, 400, 13)]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in quality.text_statistics(frame).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == direct(text), repr(text)


def test_learned_rules_separate_held_out_documents(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(80)]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "$$" if bad else w for w in words)))
        if i < 200:
            labels.append((i, 0 if bad else 1))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    frame = spark.createDataFrame(labels + [(5, None), (None, 0)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge_documents(documents, frame).collect()}
    assert [judged[i].kept for i in range(200, 300)] == [i % 4 != 0 for i in range(200, 300)]
    unlabelled = quality.judge_documents(documents, frame.limit(0))
    assert unlabelled.where("kept").count() == 300
    assert quality.judge_documents(documents.limit(0), frame).count() == 0
