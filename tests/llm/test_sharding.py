"""Shard placement: balance, minimal movement and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from workpulse.llm import sharding


def test_jump_hash_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        now = sharding.jump_hash(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all()
        assert abs(moved.mean() - 1 / shards) < 0.02
        before = now


def test_every_document_gets_one_gapless_slot(spark):
    rows = [(i, "é" * (i % 5), 3) for i in range(3000)] + [(7, None, 1), (7, None, 1), (None, "x", 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shard_documents(frame).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert sharding.shard_documents(frame.limit(0)).count() == 0
