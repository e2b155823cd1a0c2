"""Paragraphs and passages that repeat across documents, exactly or nearly.

Equal paragraphs are grouped by digest first. The different ones get a MinHash
signature in bands tuned for high recall; paragraphs that share a band are
candidates, and the exact Jaccard similarity of their five-word shingles
decides. Verified links form groups, of which one paragraph stays.

Passages may lie inside longer paragraphs or run over several lines, so they are
looked for in the whole word sequence, in windows of 24 words. A near copy of 50
words or more always has such a window unchanged. Only windows whose smallest
hash of eight words occurs again are compared; neighbouring matches are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from workpulse.llm.components import components
from workpulse.llm.shared import read_table, stored, texts
from workpulse.llm.simhash import shingle_hashes

#: Words in a shingle, and the similarity from which paragraphs are near copies.
SHINGLE, SIMILARITY = 5, 0.8
#: Shorter paragraphs are everyday lines that clean documents share.
MIN_WORDS = 20
#: Hashes in a band, and the share of pairs at SIMILARITY that the bands must catch.
BAND_ROWS, RECALL = 4, 0.999
#: Members of a bucket compared with each other in one task; larger buckets are compared block by block.
BLOCK = 1000
#: Words in a window of a passage, and in the strings of which the one with the smallest hash files it.
PASSAGE, SEED = 24, 8
#: Changed words between two matching windows that still leave a near copy.
CHANGED = 1


def band_count(similarity: float = SIMILARITY, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Fewest bands that catch a pair of the given similarity with at least the given chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def band_keys(shingles: list[list[int]], bands: int) -> np.ndarray:
    """One row of band keys per list of shingle hashes; no list may be empty."""
    sizes = np.array([len(s) for s in shingles])
    hashes = np.fromiter((h for s in shingles for h in s), dtype=np.uint64, count=int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    draw = np.random.default_rng(20)
    keys = np.zeros((len(sizes), bands), dtype=np.uint64)
    for band in range(bands):
        for _ in range(BAND_ROWS):
            factor, shift = (draw.integers(1, 1 << 63, dtype=np.uint64) for _ in range(2))
            mixed = hashes * (factor | np.uint64(1)) + shift
            mixed ^= mixed >> np.uint64(32)
            smallest = np.minimum.reduceat(mixed, starts)
            keys[:, band] = (keys[:, band] ^ smallest) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 1)
    return keys


def split_paragraphs(text: str) -> list[tuple[int, int, bytes]]:
    """``(start, end, UTF-8 text)`` in code points of each line with at least ``MIN_WORDS`` words."""
    out, start = [], 0
    for line in text.split("\n"):
        # A line of n words has at least 2n - 1 characters.
        if len(line) >= 2 * MIN_WORDS - 1:
            raw = line.encode()
            if len(raw.split()) >= MIN_WORDS:
                out.append((start, start + len(line), raw))
        start += len(line) + 1
    return out


def paragraph_signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end, digest, bands`` of every paragraph; equal words have an equal digest."""
    bands = band_count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [(row, p) for row, text in enumerate(part.column(1).to_pylist()) for p in split_paragraphs(text)]
                if not found:
                    continue
                keys = band_keys([shingle_hashes(raw, SHINGLE) for _, (_, _, raw) in found], bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array([row for row, _ in found], pa.int64())),
                        pa.array([p[0] for _, p in found], pa.int64()),
                        pa.array([p[1] for _, p in found], pa.int64()),
                        pa.array([xxh3_128_digest(b" ".join(p[2].lower().split())) for _, p in found], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.ravel())),
                    ],
                    ["doc_id", "start", "end", "digest", "bands"],
                )

    rows = texts(documents)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, end long, digest binary, bands array<long>")


def shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles`` of the paragraphs in ``wanted(node: struct<doc_id, start>)``."""
    # Written first, so that Spark knows its size and shuffles the texts only if it is large.
    starts = stored(
        wanted.groupBy(F.col("node.doc_id").alias("wanted_id")).agg(F.collect_set("node.start").alias("starts")), "wanted"
    )
    rows = texts(documents).join(starts, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, sets = [], [], []
            for row, (text, starts_) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                chosen = set(starts_)
                for start, _, raw in split_paragraphs(text):
                    if start in chosen:
                        ids.append(row)
                        places.append(start)
                        sets.append(np.unique(np.array(shingle_hashes(raw, SHINGLE), dtype=np.uint64)).view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(places, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "start", "shingles"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, start long, shingles array<long>")
    # A repeated id brings its paragraphs again; one set per node is enough.
    return found.select(F.struct("doc_id", "start").alias("node"), "shingles").dropDuplicates(["node"])


def similar(members: list[tuple[int, bool, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Links, by list position, of members whose sets reach SIMILARITY.

    Each member has its known group, whether it is on the first side of a
    comparison, and its set. Pairs of one group are skipped, as they are linked already.
    """
    group = np.array([m[0] for m in members])
    sizes = np.array([len(m[2]) for m in members])
    owner, values = np.repeat(np.arange(len(members)), sizes), np.concatenate([m[2] for m in members])
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    for i, (_, first, shingles) in enumerate(members):
        if not first or (group == group[i]).all():
            continue
        low, high = np.searchsorted(values, shingles, "left"), np.searchsorted(values, shingles, "right")
        count = high - low
        places = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        common = np.bincount(owner[places], minlength=len(members))
        for j in np.flatnonzero((common >= SIMILARITY * (sizes + sizes[i] - common)) & (group != group[i])):
            if group[j] != group[i]:
                yield i, int(j)
                group[group == group[j]] = group[i]


def link_buckets(members: DataFrame) -> DataFrame:
    """Links ``a, b`` between similar members of each bucket that are not in one group yet.

    ``members(bucket, size, node, component, shingles)``. A bucket of more than
    ``BLOCK`` members is dealt out as pairs of blocks, so that no task holds it whole.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") <= F.col("other")).alias("first"), F.xxhash64("component").alias("known"), "node", "shingles",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch.column(k).to_pylist() for k in range(5)), batch.column(5), batch.column(6))
        )
        for _, group in groupby(rows, key=lambda row: row[:3]):
            held = list(group)
            found = list(similar([(row[4], row[3], row[6].values.to_numpy()) for row in held]))
            if found:
                sides = [pa.array([held[pair[side]][5].as_py() for pair in found], node_type) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    node = members.schema["node"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    node_type = to_arrow_type(node)
    grouped = pairs.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return grouped.mapInArrow(run, f"a {node.simpleString()}, b {node.simpleString()}")


def repeated_paragraphs(documents: DataFrame) -> DataFrame:
    """Every paragraph of 20 words or more that also occurs, exactly or nearly, elsewhere.

    Returns ``doc_id, start, end, kept_doc_id, kept_start, removed``: the place
    in code points, the first paragraph of its group by id and place, and
    whether this one is to go, which is all but that first. Paragraphs without a
    copy have no row. NULL and empty texts have no paragraphs.
    """
    found = stored(paragraph_signatures(documents), "paragraphs")
    node = F.struct("doc_id", "start")
    different = stored(
        found.groupBy("digest").agg(F.min(node).alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "different-paragraphs",
    )
    # Most buckets hold one paragraph. They are counted by key alone, so that only the others carry more.
    banded = different.select("node", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "node.doc_id", "node.start"
    )
    shared = stored(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    candidates = stored(banded.join(shared, "bucket").select("bucket", node.alias("node")), "candidates")
    # Near copies meet in many bands with the same partners; one such bucket is enough.
    buckets = (
        candidates.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("hub"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
        .groupBy("size", "hub", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = stored(candidates.join(buckets.select("bucket", "size", "hub"), "bucket"), "buckets")
    sets = stored(shingle_sets(documents, members.select("node").distinct()), "shingles")
    # First every member against the first of its bucket, which settles groups of near copies of any size.
    stars = members.where("node != hub").select("node", "hub").distinct()
    hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    close = common >= SIMILARITY * (F.size("shingles") + F.size("hub_shingles") - common)
    links = stored(
        stars.join(sets, "node").join(hubs, "hub").where(close).select(F.col("node").alias("a"), F.col("hub").alias("b")),
        "paragraph-links",
    )
    groups = stored(components(links), "paragraph-groups")
    placed = members.join(groups, "node", "left").select("bucket", "size", "node", F.coalesce("component", "node").alias("component"))
    # Then whatever a bucket still holds apart.
    apart = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    more = link_buckets(placed.join(apart.select("bucket"), "bucket", "left_semi").join(sets, "node"))
    groups = components(links.select("a", "b").union(more))
    first = different.join(groups, "node", "left").select("digest", "copies", F.coalesce("component", "node").alias("kept"))
    totals = first.groupBy("kept").agg(F.sum("copies").alias("total")).where("total > 1")
    kept = first.join(totals, "kept").select("digest", "kept")
    return found.join(kept, "digest").select(
        "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"),
        (node != F.col("kept")).alias("removed"),
    )


def passage_windows(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of a text, and the smallest hash of eight words in it."""
    words = raw.lower().split()
    if len(words) < PASSAGE:
        return (np.zeros(0, np.uint64),) * 2
    seeds = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    for width, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        seeds = seeds[:-width] * np.uint64(factor) + (seeds[width:] ^ seeds[width:] >> np.uint64(29))
    seeds ^= seeds >> np.uint64(32)
    seeds *= np.uint64(0x9E3779B97F4A7C15)
    windows = (seeds[: -2 * SEED] * np.uint64(0xA0761D6478BD642F) + seeds[SEED:-SEED]) * np.uint64(0xE7037ED1A0B428DB)
    smallest = np.lib.stride_tricks.sliding_window_view(seeds, PASSAGE - SEED + 1).min(axis=1)
    return windows + seeds[2 * SEED :], smallest


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    inside = np.r_[False, (codes != 32) & ((codes < 9) | (codes > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def removed_words(start: np.ndarray, spans: list[dict] | None) -> np.ndarray:
    """Per window, how many of its words lie in the given spans of characters."""
    removed = np.zeros(len(start) + 1, dtype=np.int64)
    for span in spans or []:
        removed[1 + np.searchsorted(start, span["start"]) : 1 + np.searchsorted(start, span["end"])] = 1
    removed = np.cumsum(removed)
    return removed[PASSAGE:] - removed[:-PASSAGE]


def shared_seeds(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``wanted_id, seeds``: per document, the smallest hashes that also file a window elsewhere.

    Windows that lie wholly in the removed spans ``gone(gone_id, gone)`` do not
    count. So what only removed text repeats is left out before any window is written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, spans) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                smallest = passage_windows(text.encode())[1]
                at = np.arange(len(smallest))
                if spans and len(smallest):
                    at = np.flatnonzero(removed_words(word_places(text)[0], spans) < PASSAGE)
                    smallest = smallest[at]
                first = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (np.diff(at) != 1)]) if len(at) else at
                # One string files its neighbouring windows only, so a longer run holds it twice.
                times = 1 + (np.diff(np.r_[first, len(smallest)]) > PASSAGE - SEED + 1)
                found.append(np.repeat(smallest[first], times))
                rows.append(np.full(len(found[-1]), row))
            if rows:
                seeds = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), seeds], ["wanted_id", "seed"])

    rows = texts(documents).join(gone, F.col("doc_id") == F.col("gone_id"), "left").select("doc_id", "text", "gone")
    seeds = stored(rows.mapInArrow(run, f"wanted_id {rows.schema['doc_id'].dataType.simpleString()}, seed long"), "seeds")
    shared = stored(seeds.groupBy("seed").count().where("count > 1").select("seed"), "shared-seeds")
    return seeds.join(shared, "seed").groupBy("wanted_id").agg(F.collect_set("seed").alias("seeds"))


def repeated_passages(documents: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Passages of 24 words or more that stand elsewhere, besides the ``paragraphs`` that are removed.

    Takes and returns rows like those of ``repeated_paragraphs``. The kept copy
    is the first that no removed paragraph touches, so the words always stay
    somewhere. Every passage of 50 words or more is found, also if a near copy.
    """
    gone = paragraphs.where("removed").groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    # Written first, so that Spark knows its size and shuffles the texts only if it is large.
    gone = stored(gone, "removed-spans")
    wanted = shared_seeds(documents, gone).join(gone, F.col("wanted_id") == F.col("gone_id"), "left").select("wanted_id", "seeds", "gone")
    wanted = stored(wanted, "wanted-seeds")
    rows = texts(documents).join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "seeds", "gone")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py()
                windows, smallest = passage_windows(text.encode())
                start, end = word_places(text)
                removed = removed_words(start, batch.column(3)[row].as_py())
                at = np.flatnonzero(np.isin(smallest, batch.column(2)[row].values.to_numpy().view(np.uint64)) & (removed < PASSAGE))
                columns = [windows[at].view(np.int64), at, start[at], end[at + PASSAGE - 1], removed[at] == 0]
                ids = batch.column(0).take(pa.array(np.full(len(at), row)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "window", "at", "start", "end", "stays"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(run, f"doc_id {kind}, window long, at long, start long, end long, stays boolean"), "windows")
    place = F.struct("doc_id", "at", "start")
    apart = lambda other: (F.col(f"{other}.doc_id") != F.col("kept.doc_id")) | (F.col(f"{other}.at") >= F.col("kept.at") + PASSAGE)
    copies = found.groupBy("window").agg(F.min(F.when(F.col("stays"), place)).alias("kept"), F.max(place).alias("last"))
    # There may be a row per word from here on: each step is written, so that only one step's shuffle is on disk.
    copies = stored(copies.where((F.col("last") > F.col("kept")) & apart("last")).select("window", "kept"), "kept-windows")
    matched = found.withColumn("own", place).join(copies, "window").withColumn("removed", F.col("own") != F.col("kept"))
    matched = matched.where(~F.col("removed") | (F.col("own") > F.col("kept")) & apart("own"))
    matched = stored(matched.select("doc_id", "at", "start", "end", "kept", "removed"), "matched-windows")
    order = Window.partitionBy("doc_id", "removed").orderBy("at")
    before = lambda column: F.lag(column).over(order)
    shift = F.col("at") - F.col("kept.at")
    joined = (
        (before("kept.doc_id") == F.col("kept.doc_id"))
        & (F.col("at") - before("at") <= PASSAGE + CHANGED)
        & (F.abs(shift - before(shift)) <= CHANGED)
    )
    spans = matched.withColumn("new", F.when(joined, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
    return spans.groupBy("doc_id", "removed", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kept", "at").alias("kept")
    ).select("doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"), "removed")


def repeated_text(documents: DataFrame) -> DataFrame:
    """Repeated paragraphs, and the repeated passages that they leave."""
    paragraphs = stored(repeated_paragraphs(documents), "repeated-paragraphs")
    return paragraphs.union(repeated_passages(documents, paragraphs))


def paragraph_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated paragraphs and passages of all documents."""
    return repeated_text(read_table(spark, data_dir, "documents"))
