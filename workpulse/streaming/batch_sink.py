"""Output folders for streaming micro-batches that never overwrite or delete.

Each micro-batch attempt appends its rows under ``batch_id=<n>/attempt=<id>``
and then appends one row to the sink's commit log. A batch that Spark replays
after a failure writes a new attempt beside the old one; readers take exactly
one committed attempt per batch (the latest), so a batch never counts twice and
rows of an attempt that died before its commit are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.session import path_exists

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_COLUMN, T.LongType(), False),
        T.StructField(ATTEMPT_COLUMN, T.StringType(), False),
        T.StructField("snapshot", T.BooleanType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


class BatchSink:
    """A folder of micro-batch outputs with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def write(self, rows: DataFrame, batch_id: int, snapshot: bool = False) -> None:
        """Append one attempt of a batch, then record it as committed."""
        attempt = uuid.uuid4().hex[:12]
        (
            rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .withColumn(ATTEMPT_COLUMN, F.lit(attempt))
            .write.mode("append")
            .partitionBy(BATCH_COLUMN, ATTEMPT_COLUMN)
            .parquet(self.path)
        )
        entry = [(batch_id, attempt, snapshot, dt.datetime.now(dt.timezone.utc))]
        self.spark.createDataFrame(entry, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )

    def commits(self) -> DataFrame:
        """One committed attempt per batch: the latest."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        latest = Window.partitionBy(BATCH_COLUMN).orderBy(F.col("committed_at").desc())
        return (
            log.withColumn("_n", F.row_number().over(latest))
            .where(F.col("_n") == 1)
            .drop("_n")
        )

    def last_snapshot(self, before: int | None = None) -> int:
        """Batch id of the latest committed snapshot, 0 when there is none.

        A batch that is replayed passes its own id as ``before``, so that it
        builds on the snapshot it was first built on and not on itself.
        """
        snapshots = self.commits().where(F.col("snapshot"))
        if before is not None:
            snapshots = snapshots.where(F.col(BATCH_COLUMN) < F.lit(before))
        row = snapshots.agg(F.max(BATCH_COLUMN)).first()
        return int(row[0]) if row and row[0] is not None else 0

    def read(self, schema: T.StructType | None = None, since: int = 0,
             before: int | None = None) -> DataFrame:
        """Rows of the committed attempts of batches ``since`` <= id < ``before``.

        ``schema`` (the batch rows' own columns) lets an output without data
        files read as empty.
        """
        chosen = self.commits().where(F.col(BATCH_COLUMN) >= F.lit(since))
        if before is not None:
            chosen = chosen.where(F.col(BATCH_COLUMN) < F.lit(before))
        chosen = chosen.select(BATCH_COLUMN, ATTEMPT_COLUMN)
        if schema is not None:
            stored = T.StructType(
                schema.fields
                + [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())]
            )
            if not path_exists(self.spark, self.path):
                return self.spark.createDataFrame([], stored).drop(ATTEMPT_COLUMN)
            written = self.spark.read.schema(stored).parquet(self.path)
        else:
            written = self.spark.read.parquet(self.path)
        written = written.where(F.col(BATCH_COLUMN) >= F.lit(since))
        if before is not None:
            written = written.where(F.col(BATCH_COLUMN) < F.lit(before))
        return written.join(chosen, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)
