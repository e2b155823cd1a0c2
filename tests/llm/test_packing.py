"""Packing: exact token ids, complete and gapless sequences, little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
from tokenizers import Tokenizer

from workpulse.llm import packing


def test_word_by_word_ids_equal_those_of_the_whole_text():
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    whole, encoder, draw = Tokenizer.from_str(definition), packing.WordEncoder(definition), random.Random(6)
    parts = ["the", "It's", "l'été", "é", "́", " ", "\n", "\t", " ", " ", "1234", "İ", "ΟΔΟΣ", "<|endoftext|>",
             "😀", "!!", "한국", "\u0000", "\u0085", "ß", "'", "s", "</w>", "<|", "\r\n", "​", "ﬁ", "J", "̌", ".", ",", "<|ENDOFTEXT|>", "\x01"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    got = [np.frombuffer(b, dtype="<u4").tolist() for b in encoder.encode(texts)]
    assert got == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_plain_words_have_the_ids_of_the_whole_way():
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    whole, encoder, draw = Tokenizer.from_str(definition), packing.WordEncoder(definition), random.Random(9)
    signs = [chr(c) for c in range(1, 0x180)]
    words = signs + ["".join(draw.choices(signs, k=draw.randint(2, 9))) for _ in range(5000)]
    words += ["".join(draw.choices("abestéÜ.,-'<|>07", k=draw.randint(2, 9))) for _ in range(5000)]
    got = [np.frombuffer(b, dtype="<u4").tolist() for b in encoder.encode(words)]
    assert got == [e.ids for e in whole.encode_batch(words, add_special_tokens=False)]


def test_spellings_of_a_word_are_not_each_normalised_again():
    with open(packing.tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    text = 'Überlieferung überlieferung, ÜBERLIEFERUNG. ("Überlieferung") überlieferung-2024'
    encoder = packing.WordEncoder(definition)
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    (got,) = encoder.encode([text])
    assert np.frombuffer(got, dtype="<u4").tolist() == Tokenizer.from_str(definition).encode(text).ids
    assert "lieferung" not in str(encoder.tokenizer.mock_calls).lower()


def test_patterns_cover_demand_close_to_the_volume_bound():
    draw = np.random.default_rng(7)
    demand = draw.integers(0, 400, 256)
    plan = packing.cutting_patterns(demand)
    lengths = np.arange(1, 257)
    assert all((p * lengths).sum() <= 256 and n > 0 for p, n in plan)
    assert (sum(p * n for p, n in plan) >= demand).all()
    assert sum(n for _, n in plan) <= 1.02 * (demand * lengths).sum() / 256 + 2
    assert packing.cutting_patterns(np.zeros(256, dtype=np.int64)) == []


def test_every_token_lies_in_exactly_one_place(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(["one", "two", "three", "x,y"], k=draw.randint(0, 900))), 1) for i in range(300)]
    rows += [(400, None, 1), (401, "", 1), (402, "one " * 9000, 1), (403, "same", 1), (403, "same", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = packing.pack_documents(frame).collect()
    whole = Tokenizer.from_file(packing.tokenizer_file())
    ids = {i: np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], dtype="<u4") for i, t, _ in rows}
    sequences, starts = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id].append((r.start, r.length))
    for pieces in sequences.values():
        ends = [0] + [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert sum(n for _, n in starts.pop(403)) == 2 * len(ids[403])
    assert all(sum(n for _, n in starts[i]) == len(ids[i]) for i in starts) and len(starts) == 303
    total = sum(r.length for r in got)
    assert 2048 * len(sequences) <= 1.03 * total + 2 * 2048
    assert packing.pack_documents(frame.limit(0)).count() == 0
