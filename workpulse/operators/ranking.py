"""Row positions along a global order without moving all rows into one task.

A ``row_number()`` over a window with no partition puts every row in a single
task. Here the rows are range-partitioned and sorted by ``orderBy``, the result is
checkpointed so the partition boundaries cannot change between the two passes
below, and each row's position is its partition's offset plus its index inside
the partition. The offsets come from one count per partition, a table with as
many rows as there are partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.session import shared_folder

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's index within its partition in the lower 33 bits.
_ROW_INDEX_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... along ``order``; ties keep an arbitrary but fixed order."""
    spark = df.sparkSession
    shared_folder(spark)  # a reliable checkpoint needs the shared checkpoint folder
    # The input row id breaks ties, so range partitioning can split a value
    # shared by many rows; tied rows may take any position among themselves.
    ordered = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_tie"))
        .drop("_tie")
        .checkpoint(eager=True)
    )
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_INDEX_BITS)
    position = (F.col("_offset") + local_index + F.lit(1)).cast("long")
    return (
        tagged.join(offsets, "_part")
        .select(position.alias(name), *[F.col(c) for c in df.columns])
    )
