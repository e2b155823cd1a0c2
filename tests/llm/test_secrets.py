"""Secret patterns and models; every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import string

from workpulse.llm import secrets


def samples(seed: int, n: int) -> list[tuple[str, bool]]:
    draw = random.Random(seed)
    parts = ["read", "file", "count", "user", "session", "update", "index", "table", "name", "value", "load"]
    out = []
    for _ in range(n):
        out.append(("_".join(draw.choices(parts, k=4)), False))
        out.append(("".join(draw.choices(string.ascii_letters + string.digits, k=28)), True))
    return out


def test_patterns_keep_their_order_and_drop_short_values():
    text = 'é PassWord = "abcd1234" token: secret: abcdefghijk API_KEY=short AKIAABCDEFGH1234 ' + "0a" * 16 + " ſecret=abcdefghijk"
    spans = secrets.base_spans(text)
    assert [(secrets.KINDS[k], text[s:e]) for s, k, e in spans] == [
        ("assign", 'PassWord = "abcd1234'), ("access", "AKIAABCDEFGH1234"), ("hex", "0a" * 16)
    ]


def test_models_tell_random_strings_on_held_out_samples():
    models = secrets.train_models(samples(1, 800))
    verdicts = [(models.score(s) > models.threshold) == r for s, r in samples(2, 400)]
    assert sum(verdicts) >= 0.98 * len(verdicts)
    assert secrets.train_models([]).threshold == float("inf")


def test_whole_table(spark):
    random_string = samples(3, 1)[1][0]
    rows = [(1, None), (2, ""), (3, "x " * 30000 + "token=abcdefgh12"), (4, f"see {random_string} here"), (4, "user_session_update_index")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    models = secrets.train_models(samples(1, 800))
    got = sorted((r.doc_id, r.n_assign, r.spans, r.base_sha256) for r in secrets.find_secrets(frame, models).collect())
    empty = hashlib.sha256(b"").hexdigest()
    late = "assign:60000:60016"
    assert got == [
        (1, 0, "", empty), (2, 0, "", empty), (3, 1, late, hashlib.sha256(late.encode()).hexdigest()),
        (4, 0, "", empty), (4, 0, "random:4:32", empty),
    ]
    assert secrets.find_secrets(frame.limit(0)).count() == 0


def test_many_secrets_without_a_form_are_found_by_models_of_the_same_texts(spark):
    draw = random.Random(5)
    words = [a + b for a in ("read", "file", "count", "user", "sess", "table", "load") for b in ("er", "ing", "ion", "s", "able", "ment")]
    rows, planted = [], {}
    for i in range(300):
        planted[i] = "".join(draw.choices(string.ascii_letters + string.digits, k=32))
        name = "_".join(draw.choices(words, k=4))
        rows.append((i, f"{' '.join(draw.choices(words, k=40))} {name} /{name.replace('_', '/')} {'=' * 20} {draw.randrange(10**15, 10**16)} {planted[i]} end"))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    right = 0
    for r in secrets.find_secrets(frame).collect():
        start = texts[r.doc_id].index(planted[r.doc_id])
        right += r.spans == f"random:{start}:{start + 32}"
    assert right >= 0.98 * len(rows)
    left = {r.doc_id: r.text for r in secrets.redact_secrets(frame).collect()}
    assert sum(planted[i] in left[i] for i in left) <= 0.02 * len(rows)


def test_identifiers_apart_from_patterns():
    draw = random.Random(8)
    for _ in range(200):
        pieces = ["0a" * 16, "token=abcdefgh1234", "AKIAABCDEFGH1234", "user_session_update", "x", samples(draw.randrange(99), 1)[1][0]]
        text = "".join(draw.choice(pieces) + draw.choice((" ", "", "/")) for _ in range(12))
        spans = secrets.base_spans(text)
        want = [m.span() for m in secrets.IDENTIFIER.finditer(text) if not any(s < m.end() and m.start() < e for s, _, e in spans)]
        assert [m.span() for m in secrets.apart_from(spans, text)] == want
    # Comparing each digest with all others would take hours.
    models = secrets.train_models(samples(1, 800))
    assert len(secrets.all_spans(f"{'0a' * 16} " * 300_000, models)) == 300_000


def test_redaction_covers_overlapping_spans():
    assert secrets.redact("a bcdefg h", [(2, 0, 6), (4, 2, 8)]) == "a [secret] h"
