"""Helpers shared by the training-data operators: inputs, written intermediates, row numbering."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.session import shared_folder, table_path

#: Spark's setting for dropping a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def texts(frame: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Just ``doc_id`` and ``text``, with a NULL text read as the empty text."""
    return frame.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared folder."""
    return f"{shared_folder(spark)}/workpulse-llm/{name}-{uuid.uuid4().hex}"


def arrow_address(folder: str) -> str:
    """A Spark folder address as pyarrow takes it, which knows S3 by the scheme ``s3`` only."""
    scheme, mark, rest = folder.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The shuffle files behind the rows are of no more use then, and Spark drops
    them at once instead of when the driver next collects its garbage.
    """
    spark = frame.sparkSession
    folder = fresh_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)


def numbered(
    frame: DataFrame, group: list[str], order: list[str], name: str, rows_per_bucket: int = 100_000
) -> DataFrame:
    """Add ``name``: a gapless position from 0 inside each group, without one task per group.

    Each group is split into hash buckets of its ordering columns. One small
    table counts the rows of every bucket, running sums of those counts give
    each bucket its first position, and rows are ranked inside their bucket
    only. A group of any size is thus spread over many tasks. Rows equal in
    all of ``order`` take neighbouring positions in either order.
    """
    buckets = max(1, math.ceil(frame.count() / rows_per_bucket))
    rows = frame.withColumn("__bucket", F.pmod(F.xxhash64(F.lit("bucket"), *order), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*group, "__bucket")
        .agg(F.count("*").alias("__rows"))
        .select(*group, "__bucket", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(*group, "__bucket").orderBy(*order)
    ranked = rows.withColumn("__rank", F.row_number().over(inside) - 1)
    return (
        ranked.join(starts, [*group, "__bucket"])
        .withColumn(name, (F.col("__start") + F.col("__rank")).cast("long"))
        .drop("__bucket", "__rank", "__start")
    )


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task's partition, or None if it has none."""
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")
