"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

Two texts that share most of their word shingles have fingerprints that differ
in few bits. The search for such pairs compares groups, not single codes: codes
are sorted by Gray rank, so codes with a common leading pattern lie together
under one node that holds the pattern once. Pairs of nodes are compared from
the top, their differing bits add up on the way down, and a pair of whole
groups is dropped as soon as the sum exceeds the distance asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from workpulse.llm.components import components
from workpulse.llm.shared import gathered, read_table, stored, texts

#: Codes at most 3 bits apart agree in at least one of 4 blocks of 16 bits.
BLOCKS = 4
#: Bits of the leading pattern that the nodes of each level of the index hold.
LEVELS = (16, 24, 32, 40, 48, 56, 64)
#: Pairs of nodes compared at once.
BATCH = 1 << 20


def shingle_hashes(raw: bytes, width: int) -> list[int]:
    """XXH64 (seed 42) of each word shingle, ASCII letters in lower case."""
    words = raw.lower().split()
    if not words:
        return []
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    return list(map(xxh64_intdigest, shingles, repeat(42)))


def fingerprints_of(hash_lists: list[list[int]]) -> np.ndarray:
    """One 64-bit SimHash per list: a bit is set if over half of the hashes have it; no hashes give 0."""
    sizes = np.array([len(h) for h in hash_lists], dtype=np.int64)
    out = np.zeros(len(sizes), dtype=np.uint64)
    if not sizes.sum():
        return out
    hashes = np.fromiter((h for hs in hash_lists for h in hs), dtype=np.uint64, count=int(sizes.sum()))
    # Bits are counted in the 8 byte lanes of a 64-bit sum, in runs of at most 255 hashes.
    runs = -(-sizes // 255)
    owner = np.repeat(np.arange(len(sizes)), runs)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = (np.cumsum(sizes) - sizes)[owner] + 255 * inside
    filled = np.flatnonzero(sizes)
    first_run = (np.cumsum(runs) - runs)[filled]
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, starts).astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        totals = np.add.reduceat(counts, first_run, axis=0)
        for lane in range(8):
            majority = 2 * totals[:, lane] > sizes[filled]
            out[filled] |= majority.astype(np.uint64) << np.uint64(8 * lane + bit)
    return out


def document_fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, code``: the SimHash of each whole text, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).cast(pa.binary())
            codes = fingerprints_of([shingle_hashes(text.as_py(), width) for text in raw])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = texts(documents)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence; codes with equal leading bits stay neighbours."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of codes that share their first 16 bits and differ in at most ``distance`` bits.

    ``codes`` must be sorted by Gray rank and free of repeats.
    """
    starts = []
    for bits in LEVELS:
        prefix = codes >> np.uint64(64 - bits)
        starts.append(np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]]))
    # Children of each node: a range of nodes one level down.
    children = [np.searchsorted(starts[k + 1], np.r_[starts[k], len(codes)]) for k in range(len(LEVELS) - 1)]
    top = np.arange(len(starts[0]))
    todo = [(0, top, top, np.zeros(len(top), dtype=np.int64))]
    while todo:
        level, left, right, apart = todo.pop()
        if level == len(LEVELS) - 1:
            differ = left != right
            yield left[differ], right[differ]
            continue
        first, count = children[level][:-1], np.diff(children[level])
        pairs = count[left] * count[right]
        cut = int(np.searchsorted(np.cumsum(pairs), BATCH)) + 1
        if cut < len(left):
            todo.append((level, left[cut:], right[cut:], apart[cut:]))
            left, right, apart, pairs = left[:cut], right[:cut], apart[:cut], pairs[:cut]
        parent = np.repeat(np.arange(len(left)), pairs)
        inside = np.arange(len(parent)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        width = count[right][parent]
        a, b = first[left][parent] + inside // width, first[right][parent] + inside % width
        bits = LEVELS[level + 1]
        shift, mask = np.uint64(64 - bits), np.uint64((1 << (bits - LEVELS[level])) - 1)
        patterns = (codes[starts[level + 1]] >> shift) & mask
        total = apart[parent] + np.bitwise_count(patterns[a] ^ patterns[b])
        near = (total <= distance) & (a <= b)
        todo.append((level + 1, a[near], b[near], total[near]))


def spanning_links(codes: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all close pairs do, at most one per code."""
    order = np.argsort(gray_rank(codes), kind="stable")
    codes, ids = codes[order], ids[order]
    root = np.arange(len(codes))
    for left, right in close_pairs(codes, distance):
        while True:
            a, b = root[left], root[right]
            open_pairs = a != b
            if not open_pairs.any():
                break
            left, right, a, b = left[open_pairs], right[open_pairs], a[open_pairs], b[open_pairs]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    tied = root != np.arange(len(root))
    return ids[tied], ids[root[tied]]


def near_duplicate_groups(documents: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits (up to 3).

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the
    smallest id that can be reached. NULL and empty texts have fingerprint 0
    and are linked like all others. Equal texts share a fingerprint, which is
    searched once however many there are. An empty table gives no rows.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"distance must be 0 to {BLOCKS - 1}")
    coded = stored(document_fingerprints(documents, width), "fingerprints")
    codes = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        turned, ids = table["turned"].to_numpy().view(np.uint64), table["first_id"].to_numpy()
        block = table["block"].to_numpy()
        for k in np.unique(block):
            a, b = spanning_links(turned[block == k], ids[block == k], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    # Each code goes to four tables, turned so that another block leads in each.
    blocks = codes.select("code", "first_id", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    turned = blocks.select(
        F.expr("shiftleft(code, 16 * block) | if(block = 0, 0L, shiftrightunsigned(code, 64 - 16 * block))").alias("turned"),
        "first_id", "block",
    )
    links = turned.repartition("block", F.shiftrightunsigned("turned", 48)).mapInArrow(search, "a long, b long")
    linked = components(links).withColumnRenamed("node", "first_id")
    groups = codes.join(linked, "first_id", "left").select("code", F.coalesce("component", "first_id").alias("component_id"))
    return coded.join(groups, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
