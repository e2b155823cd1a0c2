"""SimHash codes and groups against direct computation, and components on made-up graphs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from workpulse.llm import simhash
from workpulse.llm.components import components


def direct_code(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_codes_match_direct_computation():
    draw = random.Random(1)
    texts = ["", " \t\n", "One", "one TWO", "ÀB c d", "x " * 700] + [
        " ".join(draw.choice("abcdefgh") for _ in range(n)) for n in (3, 254, 257, 258, 900)
    ]
    got = simhash.fingerprints_of([simhash.shingle_hashes(t.encode(), 3) for t in texts])
    assert [int(c) for c in got] == [direct_code(t) for t in texts]


def test_index_finds_every_close_pair_in_a_block():
    draw = random.Random(2)
    codes = set()
    while len(codes) < 600:
        code = draw.getrandbits(5) << 50 | draw.getrandbits(14)
        codes.add(code ^ (1 << draw.randrange(48)))
    codes = np.array(sorted(codes), dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = {tuple(sorted(p)) for a, b in simhash.close_pairs(codes, 3) for p in zip(a.tolist(), b.tolist())}
    want = {
        (i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
        if int(codes[i]) >> 48 == int(codes[j]) >> 48 and (int(codes[i]) ^ int(codes[j])).bit_count() <= 3
    }
    assert got == want


def test_groups_match_brute_force(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=300)) for _ in range(6)]
    rows = []
    for i in range(80):
        words = base[i % 6].split()
        for _ in range(draw.choice((0, 1, 4))):
            words[draw.randrange(len(words))] = "zz"
        rows.append((i, " ".join(words), "clash"))
    rows += [(900, None, ""), (901, "", ""), (902, " \n", ""), (903, "one", ""), (903, "one", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(frame).collect()}
    codes = {i: direct_code(t or "") for i, t, _ in rows}
    groups = direct_groups(sorted(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    assert got == {(i, f"{codes[i]:016x}", groups[i]) for i in codes}
    assert simhash.near_duplicate_groups(frame.limit(0)).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (3, 2), (3, 2), (500, 129)]
    frame = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components(frame).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in [*range(100, 130), 500]}
    assert components(frame.limit(0)).count() == 0
