"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept. The first three drop
documents, the fourth takes the secrets out of those that stay, and the last
returns the pieces of the training sequences. ``run`` writes every stage as
Parquet in the session's shared folder, so lost work restarts from there.

NULL and empty texts are handled as texts without words. An empty table stays
empty. Quality is judged row by row. Of rows that repeat an id, all are dropped as
leaks if one is; rows without an id count as repeats of each other there, and
none of them is dropped as a near duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm import decontamination, packing, quality, secrets, simhash
from workpulse.llm.shared import read_table, stored


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped(doc_id)``."""
    ids = dropped.select("doc_id").distinct().alias("dropped")
    return documents.alias("documents").join(ids, F.expr("documents.doc_id <=> dropped.doc_id"), "left_anti")


def keep_good_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the fixed limits or the learned quality rules reject."""
    return quality.good_documents(documents, read_table(spark, data_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents)
    return _without(documents, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, reworded or not."""
    return _without(documents, decontamination.contaminated_documents(documents, read_table(spark, data_dir, "benchmark")))


def take_out_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Deal all tokens to training sequences."""
    return packing.pack_documents(documents)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", take_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table; returns the packed pieces."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
