"""A training mix in which each source has its target share of words.

A source's target over its size says how many copies of each of its documents
the mix should hold, usually a fraction. Pivotal rounding makes the fractions
whole: two documents at a time, words move at random from one to the other until
one of them has a whole number of copies. The words of the source stay the same
at each step, and so does every document's expected share. Tasks settle their own
documents and pass on the one that is left; a tree of such steps ends with one
document per source.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from workpulse.llm.shared import read_table, stored
from workpulse.operators.ranking import with_position

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix over words of all documents, and the most copies of a document.
SHARE, MOST = 1.5, 2
#: Documents of one source that are settled in one group.
GROUP = 100_000
#: Fractions closer to a whole number than this are taken for it.
ROUNDING = 1e-9


def pair_up(rows: Iterator[dict]) -> Iterator[dict]:
    """Make the fractions of one source's documents whole, two at a time; only the last row out may keep one.

    Rows have ``size`` (at least 1), ``copies``, ``fraction`` and ``draw`` (both between 0 and 1).
    """
    held = None
    for row in rows:
        if held is None:
            held = row
            continue
        pair, held = (held, row), None
        one, other = pair
        # Words that can move to the first document, or from it, until either has a whole number of copies.
        gain = min((1 - one["fraction"]) * one["size"], other["fraction"] * other["size"])
        loss = min(one["fraction"] * one["size"], (1 - other["fraction"]) * other["size"])
        moved = gain if row["draw"] * (gain + loss) < loss else -loss
        one["fraction"] += moved / one["size"]
        other["fraction"] -= moved / other["size"]
        for document in pair:
            if ROUNDING < document["fraction"] < 1 - ROUNDING:
                held = document
            else:
                yield _rounded(document, round(document["fraction"]))
    if held:
        yield held


def _rounded(document: dict, more: int) -> dict:
    return document | {"copies": document["copies"] + more, "fraction": 0.0}


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``source, size``: words a mix should take of each source.

    Sources take ``share`` of all words in proportion to their weights, which go
    by code point of the name, NULL last. None takes more than ``most`` times its
    size; what is over goes to the others, again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(with_position(totals, [F.asc_nulls_last("source")], "place").withColumn("weight", weight), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:
        at_most = most * F.col("source_size") <= per_weight * F.col("weight")
        row = ranked.agg(
            F.count_if(at_most), F.sum(F.when(at_most, most * F.col("source_size"))), F.sum(F.when(~at_most, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, per_weight = row[0], (total - (row[1] or 0)) / row[2]
    target = F.least(F.col("source_size") * float(most), F.col("weight") * F.lit(per_weight))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 7
) -> DataFrame:
    """How many words of each document a mix takes so that its sources meet their targets.

    Returns ``doc_id, size, source_size, target, taken``: words of the document
    and of its source, the source's target, and the words taken, a whole number
    of copies of the document. A source misses its target by less than one
    document. The same seed and documents give the same mix. NULL and empty texts
    have no words; an empty table gives no rows.
    """
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.array([len(text.split()) if text else 0 for text in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], size], ["doc_id", "source", "size"])

    sizes = stored(rows.mapInArrow(count_words, f"doc_id {id_type}, source string, size long"), "sizes")
    targets = stored(source_targets(sizes, share, weights, most), "targets").withColumnRenamed("source", "of")
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = stored(
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", F.floor(copies).alias("copies"), (copies - F.floor(copies)).alias("fraction")),
        "planned-copies",
    )
    columns = to_arrow_schema(planned.schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, out = (row for batch in batches for row in batch.to_pylist()), []
        for _, group in groupby(rows, key=itemgetter("source", "group")):
            for row in pair_up(group):
                # The very last document of a source is rounded by itself.
                out.append(_rounded(row, row["draw"] < row["fraction"]) if row["fraction"] and groups == 1 else row)
                if len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, columns)
                    out = []
        yield pa.RecordBatch.from_pylist(out, columns)

    settled, open_, level = [planned.where("fraction = 0")], planned.where("fraction > 0"), 0
    while True:
        largest = open_.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        groups = max(1, math.ceil(largest / GROUP))
        dealt = open_.withColumn("draw", F.expr(f"(shiftrightunsigned(xxhash64({seed}, {level}, doc_id), 11) + 0.5D) / 9007199254740992D"))
        dealt = dealt.withColumn("group", F.pmod(F.xxhash64(F.lit(level), F.lit(seed), "doc_id"), F.lit(groups)))
        # Large documents come first, so that a small one is left.
        dealt = dealt.repartition("source", "group").sortWithinPartitions("source", "group", F.desc("size"), "draw", "doc_id")
        result = stored(dealt.mapInArrow(settle, planned.schema), "settled")
        settled.append(result.where("fraction = 0"))
        if groups == 1:
            break
        open_, level = result.where("fraction > 0"), level + 1
    every = settled[0]
    for more in settled[1:]:
        every = every.union(more)
    return every.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents by source."""
    return mix_sources(read_table(spark, data_dir, "documents"))
