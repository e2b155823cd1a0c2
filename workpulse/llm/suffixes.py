"""Removal of repeated byte strings of a fixed length, within and across documents.

A byte goes if it lies in any 100-byte string that also starts earlier. Each
100-byte window is filed under its anchor, the 24-byte string in it with the
smallest hash. Equal windows have equal anchors, so a shard that owns an anchor
sees all copies of its windows, and neighbouring windows with one anchor travel
as one region. Regions that repeat whole are settled by digest. The others are
compared in suffix arrays: sorted by Larsson-Sadakane refinement, with Kasai's
common prefixes marking equal windows. An anchor with more text than one array should
hold is dealt to several tasks. What each of them keeps is then merged by binary
search, in ranges of window hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from workpulse.llm.shared import gathered, read_table, stored, texts

#: Bytes in a window, and in an anchor.
WINDOW, ANCHOR = 100, 24
#: Bytes hashed at once, and bytes of one anchor from which on a suffix array is full.
CHUNK, SHARD = 1 << 20, 1 << 19


def regions(text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of each run of windows with one anchor.

    ``valid`` tells which windows count. Of equal hashes in a window the leftmost is the anchor.
    """
    if len(text) < WINDOW or not valid.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes, width = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93):
        hashes = hashes[:-width] * np.uint64(factor) + (hashes[width:] ^ hashes[width:] >> np.uint64(29))
        width *= 2
    # Three strings of 8 bytes make one of 24.
    anchors = (hashes[:-16] * np.uint64(0xA0761D6478BD642F) + hashes[8:-8]) * np.uint64(0xE7037ED1A0B428DB) + hashes[16:]
    anchors ^= anchors >> np.uint64(32)
    anchors *= np.uint64(0x9E3779B97F4A7C15)
    # The upper 40 bits of the hash decide, then the position.
    low = np.uint64((1 << 24) - 1)
    smallest = anchors & ~low | np.arange(len(anchors), dtype=np.uint64)
    span, width = WINDOW - ANCHOR + 1, 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[: len(smallest) - (span - width)], smallest[span - width :])
    at = (smallest & low).astype(np.int64)
    starts = np.flatnonzero(valid[: len(at)])
    at = at[starts]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(starts) != 1)])
    return starts[new], np.diff(np.r_[new, len(at)]), anchors[at[new]]


def document_regions(raw: list[bytes]) -> tuple[np.ndarray, ...]:
    """``document, start, windows, anchor, digest`` of all regions of a list of texts."""
    found = []
    group: list[tuple[int, int, bytes]] = []

    def flush() -> None:
        joined = b"".join(piece for _, _, piece in group)
        sizes = np.array([len(piece) for _, _, piece in group])
        ends = np.cumsum(sizes)
        valid = np.ones(len(joined), dtype=bool)
        for end in ends:
            valid[max(0, end - WINDOW + 1) : end] = False
        first, windows, anchor = regions(np.frombuffer(joined, dtype=np.uint8), valid)
        piece = np.searchsorted(ends, first, side="right")
        view = memoryview(joined)
        digest = [xxh3_64_intdigest(view[s : s + n + WINDOW - 1]) for s, n in zip(first.tolist(), windows.tolist())]
        offset = np.array([at for _, at, _ in group]) - (ends - sizes)
        document = np.array([d for d, _, _ in group])
        found.append((document[piece], first + offset[piece], windows, anchor, np.array(digest, dtype=np.uint64)))
        group.clear()

    held = 0
    for number, text in enumerate(raw):
        # Long texts are cut into pieces that overlap by one window less a byte, so each window is in one piece.
        for at in range(0, max(0, len(text) - WINDOW + 1), CHUNK):
            group.append((number, at, text[at : at + CHUNK + WINDOW - 1]))
            held += len(group[-1][2])
            if held >= CHUNK:
                flush()
                held = 0
    if group:
        flush()
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, kind) for k, kind in enumerate(kinds))


def later_copies(anchor: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which rows, in order, repeat both the anchor and digest of an earlier row."""
    order = np.lexsort((np.arange(len(anchor)), digest, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (digest[order][1:] == digest[order][:-1])
    out = np.zeros(len(anchor), dtype=bool)
    out[order[1:]] = same
    return out


def suffix_array(text: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of at least their first ``depth`` bytes, and each suffix's rank.

    Larsson-Sadakane refinement: ranks by the first 8 bytes, then only groups
    that are still tied are sorted, by the rank of what follows, at twice the
    length each time.
    """
    n = len(text)
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : n + k]
    order = np.argsort(key, kind="stable")
    head = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    length = 8
    while length < depth:
        tied = np.flatnonzero(~(head & np.r_[head[1:], True]))
        if not len(tied):
            break
        suffixes = order[tied]
        follows = np.where(suffixes + length < n, rank[np.minimum(suffixes + length, n - 1)], -1)
        sort = np.lexsort((follows, rank[suffixes]))
        suffixes, follows = suffixes[sort], follows[sort]
        order[tied] = suffixes
        old = rank[suffixes]
        head[tied] = np.r_[True, (old[1:] != old[:-1]) | (follows[1:] != follows[:-1])]
        new_rank = np.maximum.accumulate(np.where(head, np.arange(n), 0))
        rank[order[tied]] = new_rank[tied]
        length *= 2
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Per entry of ``order``, the bytes (up to a window) it shares with the entry before.

    Kasai's method walks a text from left to right, as the shared length falls
    by at most one a step. Here all regions are walked side by side.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    place = np.full(len(text), len(text))
    place[order] = np.arange(len(order))
    shared = np.zeros(len(text), dtype=np.int64)
    lanes, depth = np.arange(len(first)), np.zeros(len(first), dtype=np.int64)
    previous = np.full(len(first), -2)
    for step in range(int(windows.max(initial=0))):
        lanes = lanes[windows[lanes] > step]
        here = first[lanes] + step
        other = before[here]
        # The bound needs the earlier partner's next suffix to stand before this one. It may be missing,
        # or stand after it where the two partners were tied over the whole depth sorted.
        follows = (previous[lanes] >= 0) & (place[np.minimum(previous[lanes] + 1, len(text) - 1)] < place[here])
        depth[lanes] = np.where(follows & (other >= 0), np.maximum(depth[lanes] - 1, 0), 0)
        open_ = np.flatnonzero(other >= 0)
        while len(open_):
            d = depth[lanes[open_]]
            open_ = open_[d < WINDOW]
            d = depth[lanes[open_]]
            open_ = open_[text[here[open_] + d] == text[other[open_] + d]]
            depth[lanes[open_]] += 1
        shared[here] = depth[lanes]
        previous[lanes] = other
    return shared[order]


def window_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of the window at each start."""
    hashes, width, by_width = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, {}
    while width < 64:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[width:] >> np.uint64(31)) + hashes[width:]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        width *= 2
        by_width[width] = hashes
    # 64, 32 and 4 bytes make a window.
    mixed = (by_width[64][starts] * np.uint64(0x94D049BB133111EB) + by_width[32][starts + 64]) * np.uint64(0xE7037ED1A0B428DB)
    mixed = (mixed ^ mixed >> np.uint64(32)) + by_width[4][starts + 96]
    mixed *= np.uint64(0xA0761D6478BD642F)
    return mixed ^ mixed >> np.uint64(32)


def repeated_windows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``piece, offset`` of each window that an earlier piece, or an earlier part of its own, holds;
    the joined text, and where each different window first starts in it."""
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    first, windows = np.cumsum(sizes) - sizes, sizes - WINDOW + 1
    valid = np.zeros(len(text), dtype=bool)
    for s, n in zip(first, windows):
        valid[s : s + n] = True
    order, _ = suffix_array(text)
    order = order[valid[order]]
    group = np.cumsum(common_prefixes(text, order, first, windows) < WINDOW)
    group -= group[0]
    earliest = np.full(group[-1] + 1, len(text))
    np.minimum.at(earliest, group, order)
    again = np.zeros(len(text), dtype=bool)
    again[order] = order != earliest[group]
    at = np.flatnonzero(again)
    piece = np.searchsorted(first, at, side="right") - 1
    return piece, at - first[piece], text, earliest


def runs(piece: np.ndarray, offset: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``piece, first offset, count`` of consecutive windows."""
    new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (np.diff(offset) != 1)]) if len(piece) else []
    for a, b in zip(new, np.r_[new[1:], len(piece)] if len(piece) else []):
        yield int(piece[a]), int(offset[a]), int(b - a)


def parts_of_anchors(anchor: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``part, parts`` of each region, from rows sorted by anchor: so many arrays an anchor needs, and the one it is in."""
    if not len(anchor):
        return (np.zeros(0, np.int64),) * 2
    end = np.cumsum(windows + WINDOW - 1)
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[new, len(anchor)])
    before = np.repeat(np.r_[0, end][new], count)
    part = (end - before - 1) // SHARD
    return part, np.repeat(part[np.r_[new[1:], len(anchor)] - 1] + 1, count)


def compare_regions(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repeats within each array, from ``anchor, part, parts, doc_id, start, text`` sorted in that order.

    Yields ``doc_id, start, windows`` to remove and five times None. For an
    anchor of several parts it also yields, with None in their place, the windows
    that its part keeps: ``anchor, part, range, hashes, places``, sorted by hash.
    """
    held: list[tuple] = []

    def settle() -> Iterator[tuple]:
        piece, offset, text, earliest = repeated_windows([r[5] for r in held])
        for p, at, n in runs(piece, offset):
            yield held[p][3], held[p][4] + at, n, *(None,) * 5
        anchor, part, parts = held[-1][:3]
        if parts > 1:
            # Such a part has an array of its own.
            hashes = window_hashes(text, earliest)
            order = np.argsort(hashes)
            hashes, earliest = hashes[order], earliest[order]
            first = np.cumsum([0, *(len(r[5]) for r in held[:-1])])
            piece = np.searchsorted(first, earliest, side="right") - 1
            places = np.c_[np.array([r[3] for r in held])[piece], np.array([r[4] for r in held])[piece] + earliest - first[piece]]
            range_ = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            cuts = np.searchsorted(range_, np.arange(parts + 1))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if a < b:
                    yield None, None, None, anchor, part, k, hashes[a:b].tobytes(), places[a:b].astype(np.int64).tobytes()

    size = 0
    for key, group in groupby(rows, key=lambda row: row[:3]):
        if held and (size >= SHARD or key[2] > 1):
            yield from settle()
            held, size = [], 0
        for row in group:
            held.append(row)
            size += len(row[5])
        if key[2] > 1:
            yield from settle()
            held, size = [], 0
    if held:
        yield from settle()


def merge_parts(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
    """``doc_id, start, windows`` that an earlier part of the anchor keeps, from sorted ``anchor, range, part, hashes, places``."""
    for _, group in groupby(rows, key=lambda row: row[:2]):
        known = np.zeros(0, np.uint64)
        for *_, hashes, places in group:
            hashes, places = np.frombuffer(hashes, np.uint64), np.frombuffer(places, np.int64).reshape(-1, 2)
            at = np.searchsorted(known, hashes)
            again = np.r_[known, np.uint64(0)][at] == hashes
            again &= at < len(known)
            found = places[again]
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            yield from runs(found[:, 0], found[:, 1])
            known = np.insert(known, at[~again], hashes[~again])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, start, windows``: runs of 100-byte windows that also start earlier; may overlap."""
    rows = texts(documents).withColumn("text", F.col("text").cast("binary"))
    first_schema = "doc_id long, start long, windows long, anchor long, digest long"
    found = pa.schema([(name.split()[0], pa.int64()) for name in first_schema.split(", ")])

    def file_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In order of id, so that of equal regions in the batch the earliest goes on.
            batch = batch.sort_by("doc_id")
            ids = batch.column(0).to_numpy()
            document, start, windows, anchor, digest = document_regions(batch.column(1).to_pylist())
            copy = later_copies(anchor, digest)
            columns = [ids[document], start, windows, anchor.view(np.int64), digest.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c[~copy]) for c in columns], schema=found)
            gone = np.flatnonzero(copy)
            # Neighbouring regions to remove are one run of windows.
            new = np.flatnonzero(np.r_[True, (np.diff(document[gone]) != 0) | (np.diff(start[gone]) != windows[gone][:-1])]) if len(gone) else gone
            total = np.add.reduceat(windows[gone], new) if len(gone) else gone
            head = gone[new]
            columns = [pa.array(ids[document[head]]), pa.array(start[head]), pa.array(total)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(head), pa.int64()),) * 2], schema=found)

    sorted_out_columns = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "windows", "anchor", "part", "parts")])

    def without_anchor(*columns: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(columns[0]), pa.int64()),) * 3], schema=sorted_out_columns)

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = gathered(batches)
        if table is None:
            return
        settled = table.filter(table["anchor"].is_null())
        yield from without_anchor(*(settled[name].combine_chunks() for name in ("doc_id", "start", "windows")))
        rest = table.filter(table["anchor"].is_valid())
        ids, start, windows, anchor, digest = (column.to_numpy() for column in rest.columns)
        order = np.lexsort((start, ids, digest, anchor))
        ids, start, windows, anchor, digest = (c[order] for c in (ids, start, windows, anchor, digest))
        if not len(ids):
            return
        copy = np.r_[False, (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1])]
        yield from without_anchor(*(pa.array(c[copy]) for c in (ids, start, windows)))
        ids, start, windows, anchor, digest = (c[~copy] for c in (ids, start, windows, anchor, digest))
        near = np.r_[False, anchor[1:] == anchor[:-1]]
        near |= np.r_[near[1:], False]
        ids, start, windows, anchor = (c[near] for c in (ids, start, windows, anchor))
        order = np.lexsort((start, ids, anchor))
        ids, start, windows, anchor = (c[order] for c in (ids, start, windows, anchor))
        columns = [ids, start, windows, anchor, *parts_of_anchors(anchor, windows)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=sorted_out_columns)

    owner = F.coalesce("anchor", F.xxhash64("doc_id", "start"))
    regions_ = rows.mapInArrow(file_regions, first_schema).repartition(owner)
    sorted_out = stored(regions_.mapInArrow(sort_out, from_arrow_schema(sorted_out_columns)), "regions")

    wanted = sorted_out.where("anchor IS NOT NULL").groupBy(F.col("doc_id").alias("wanted_id")).agg(
        F.collect_list(F.struct("anchor", "part", "parts", "start", "windows")).alias("places")
    )
    bytes_of = F.expr(f"substring(text, int(p.start) + 1, int(p.windows) + {WINDOW - 1})")
    cut = rows.join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", F.explode("places").alias("p"))
    cut = cut.select("p.anchor", "p.part", "p.parts", "doc_id", "p.start", bytes_of.alias("text"))
    compared_columns = pa.schema([
        *((name, pa.int64()) for name in ("doc_id", "start", "windows", "anchor", "part", "range")),
        ("hashes", pa.binary()), ("places", pa.binary()),
    ])
    dealt = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "start")
    compared = stored(dealt.mapInArrow(_in_rows(compare_regions, compared_columns), from_arrow_schema(compared_columns)), "compared")
    spans = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "windows")])
    kept = compared.where("anchor IS NOT NULL").select("anchor", "range", "part", "hashes", "places")
    merged = kept.repartition("anchor", "range").sortWithinPartitions("anchor", "range", "part").mapInArrow(
        _in_rows(merge_parts, spans), from_arrow_schema(spans)
    )
    settled = [frame.where("anchor IS NULL").select("doc_id", "start", "windows") for frame in (sorted_out, compared)]
    return settled[0].union(settled[1]).union(merged)


def _in_rows(function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: pa.Schema) -> Callable:
    """``function`` from rows to rows as one from batches to batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(function(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), columns)], schema=columns)

    return run


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given byte ranges, and the number of separate ranges."""
    parts, at, count = [], 0, 0
    removed_to = -1
    for start, end in sorted(spans):
        if start > removed_to:
            count += 1
            parts.append(text[at:start])
        removed_to = max(removed_to, end)
        at = removed_to
    return b"".join(parts) + text[at:], count


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each text without the 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. All strings
    are judged on the texts as given. Ids must be integers that do not repeat.
    NULL counts as empty; texts under 100 bytes stay whole.
    """
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("span_id")).agg(
        F.collect_list(F.struct("start", "windows")).alias("spans")
    )
    rows = texts(documents).withColumn("text", F.col("text").cast("binary"))
    joined = rows.join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                if found.is_valid:
                    start, windows = (found.values.field(k).to_numpy() for k in range(2))
                    kept, count = without_spans(text, list(zip(start.tolist(), (start + windows + WINDOW - 1).tolist())))
                else:
                    kept, count = text, 0
                out.append((len(text), len(text) - len(kept), count, hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in zip(*out))], names)

    return joined.mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without byte strings that stand earlier in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
