"""Versioned Parquet tables: readers see a version only after it is complete.

Layout of a table folder::

    v=00000001-<id>/ ...  data of version 1
    v=00000002-<id>/ ...  data of version 2
    _versions/            commit log, one small Parquet file per committed version

A writer writes the next version into a new, uniquely named folder, then
appends its row (with the folder's name) to the commit log. Readers take the
highest committed version, so a job that dies half-way leaves the previous
version in place, and a rerun writes a fresh folder instead of touching the
abandoned one: nothing is ever overwritten or deleted. The commit log can carry
a list of dates, which the incremental jobs use to record which input batches a
version contains.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.session import claim_path, path_exists

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("batch_dates", T.ArrayType(T.DateType()), True),
        T.StructField("folder", T.StringType(), True),
    ]
)


class VersionedTable:
    """A folder of committed table versions with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_versions"

    def log(self) -> DataFrame:
        """Commit log rows; empty when nothing was committed yet."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)

    def _latest(self) -> Row | None:
        return self.log().orderBy(F.col("version").desc()).select("version", "folder").first()

    def current_version(self) -> int:
        """Highest committed version, 0 when there is none."""
        latest = self._latest()
        return int(latest["version"]) if latest else 0

    def version_path(self, version: int) -> str | None:
        """Folder of a committed version, or None."""
        row = self.log().where(F.col("version") == F.lit(version)).select("folder").first()
        if row is None:
            return None
        return f"{self.path}/{row['folder'] or f'v={version:08d}'}"

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version, or None when nothing was committed. ``schema`` keeps
        the type of a partition column whose only value is NULL."""
        latest = self._latest()
        if latest is None:
            return None
        folder = latest["folder"] or f"v={int(latest['version']):08d}"
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{folder}")

    def _claim(self, version: int) -> str:
        return f"{self.path}/_claims/v={version:08d}"

    def next_version(self) -> int:
        """The version that a commit would get now."""
        version = self.current_version() + 1
        # A writer that stopped between its claim and its log row used up a number.
        while path_exists(self.spark, self._claim(version)):
            version += 1
        return version

    def commit(self, df: DataFrame, batch_dates: list[dt.date] | None = None,
               compression: str | None = None, max_records_per_file: int | None = None,
               partition_by: list[str] | None = None, version: int | None = None) -> int:
        """Write ``df`` as the next version in a new folder, then record it in the log.

        A writer whose rows build on the current version asks for
        ``next_version`` before it reads and passes it here. If another writer
        took that version meanwhile, the commit is refused.
        """
        version = version or self.next_version()
        folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(f"{self.path}/{folder}")
        if not claim_path(self.spark, self._claim(version)):
            raise RuntimeError(f"version {version} of {self.path} was committed by another writer")
        entry = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc), batch_dates, folder)], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def committed_dates(self) -> DataFrame:
        """Dates recorded by all committed versions, one row per date."""
        return (
            self.log()
            .select(F.explode_outer("batch_dates").alias("batch_date"))
            .where(F.col("batch_date").isNotNull())
            .distinct()
        )
