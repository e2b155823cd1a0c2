"""Documents drawn to resemble a target text collection, by importance resampling.

Word n-grams fall into buckets by checksum. How much more often the target uses
a bucket than the corpus does is the bucket's gain; a document's weight is the
sum of the gains of its n-grams. Adding Gumbel noise to the weights and taking
the highest makes the draw a random one in which heavier documents are likelier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.shared import read_table, stored, texts
from workpulse.operators.ranking import with_position

#: Words in the longest n-gram, and buckets that n-grams fall into.
MAX_WORDS, BUCKETS = 1, 10_000
#: Documents with fewer words are never drawn; of the others, this many in a hundred are.
MIN_WORDS, PERCENT = 20, 10
SEED = 2024

#: Lower-cases A to Z and makes every ASCII character but letters and digits a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SPACES = regex.compile(rb"  +")


def ngram_pattern(words: int) -> regex.Pattern:
    """Matches so many words between word boundaries, in text with single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def ngram_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> list[np.ndarray]:
    """Bucket of every n-gram of a text, one array per pattern."""
    spaced = SPACES.sub(b" ", text.translate(LETTERS))
    return [
        np.fromiter((crc32(m[0]) for m in pattern.finditer(spaced, overlapped=True)), dtype=np.uint32) % buckets
        for pattern in patterns
    ]


def bucketed(documents: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, buckets``: the bucket numbers of all n-grams of each text, as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(1, max_words + 1)]
        for batch in batches:
            found = [ngram_buckets(text, patterns, buckets) for text in batch.column(1).to_pylist()]
            columns = [pa.array([len(f[0]) for f in found], pa.int64()), pa.array([np.concatenate(f).tobytes() for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "buckets"])

    rows = texts(documents).withColumn("text", F.col("text").cast("binary"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, buckets binary")


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """N-grams per bucket in all texts. Each task sums up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for numbers in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(numbers, dtype=np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source share, each count raised by one, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist())],
        dtype=np.int64,
    )


def resample(
    documents: DataFrame, target: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to ``target(text)`` and draw ``percent`` of those long enough.

    Returns ``doc_id, n_features, weight, score, rank``; rank counts the drawn
    documents from the highest score on, equal ones by id, and is NULL for the
    others. The same seed draws the same documents. NULL and empty texts have no
    n-grams and weight 0. Rows that repeat an id are judged each for itself.
    """
    found = stored(bucketed(documents, max_words, buckets), "ngram-buckets")
    wanted = bucketed(target.select(F.lit(0).alias("doc_id"), "text"), max_words, buckets)
    gains = bucket_gains(bucket_totals(found, buckets), bucket_totals(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [np.frombuffer(raw, dtype=np.uint32) for raw in batch.column(2).to_pylist()]
            columns = [pa.array([len(n) for n in numbers], pa.int64()), pa.array([int(gains[n].sum()) for n in numbers], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "n_words", "n_features", "weight"])

    id_type = found.schema["doc_id"].dataType.simpleString()
    weighed = found.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible"),
    )
    drawn = percent * found.where(F.col("n_words") >= min_words).count() // 100
    ranked = with_position(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
