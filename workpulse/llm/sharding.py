"""Stable shard assignment by jump consistent hashing.

A row's shard follows from its key and the shard count alone: there is no ring
or lookup table to keep. When a shard is appended, only the rows that move into
the new shard change place (about 1 in n + 1); all others stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.shared import numbered, read_table, texts, utf8_bytes


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of each 64-bit key.

    Every key walks the shard counts at which it would have moved; the jumps
    are drawn from a generator seeded with the key, about ln(shards) of them.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = np.asarray(keys).astype(np.uint64)
    home = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    landing = np.zeros(len(state), dtype=np.int64)
    while len(moving):
        home[moving] = landing
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        landing = ((home[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        stays = landing < shards
        moving, landing = moving[stays], landing[stays]
    return home


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; NULL keys share one shard."""

    @F.pandas_udf("int")
    def assign(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(dtype=np.int64).view(np.uint64), shards), dtype="int32")

    return assign(F.xxhash64(key))


def shard_documents(
    documents: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place every document in a shard, with its position there.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the
    UTF-8 length plus 1, the CRC-32 of the UTF-8 text, the law that decides
    (``key``), the shard, a gapless position in it from 0, and the shard the
    document would have with one shard more. A NULL text counts as empty; rows
    with a repeated or NULL id share a shard; an empty table gives no rows.
    """
    rows = texts(documents, id_column, text_column).select(
        "doc_id",
        (utf8_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = numbered(rows, ["shard"], ["doc_id", "size", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards by id."""
    return shard_documents(read_table(spark, data_dir, "documents"))
