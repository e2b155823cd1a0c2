"""Continuous ingestion of arriving event files into a sink table.

The stream lists arriving Parquet files (a ``binaryFile`` source from which only
the ``path`` column is selected, so file contents are not read by the listing).
Each micro-batch checks every new file's own footer schema against the seven
expected input types — the footers are read by the executors with pyarrow, in
one distributed pass — appends the rows of accepted files to the sink as they
are, and records rejected files with the reason. Both tables are ``BatchSink``
folders: a batch replayed after a failure writes a new attempt and readers take
one committed attempt per batch, so together with the stream's checkpoint every
file is ingested exactly once across stops and restarts, and nothing is
overwritten.
"""

from __future__ import annotations

import logging
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA, INPUT_COLUMN_TYPES, type_name
from workpulse.streaming.batch_sink import BatchSink

log = logging.getLogger(__name__)

# The footer reader below runs in executors; ship it with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of Spark's binaryFile source; only ``path`` is read.
_FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

def schema_problems(schema: T.StructType) -> list[str]:
    """Why a file's schema does not fit the event feed; empty when it fits."""
    return type_problems({f.name: type_name(f.dataType) for f in schema.fields})


def type_problems(column_types: dict[str, str]) -> list[str]:
    """Why columns with these Spark type names do not fit the event feed."""
    found = {name.casefold(): kind for name, kind in column_types.items()}
    problems = []
    for column, expected in INPUT_COLUMN_TYPES:
        actual = found.get(column.casefold())
        if actual is None:
            problems.append(f"{column} missing")
        elif actual != expected:
            problems.append(f"{column} is {actual}, expected {expected}")
    arrival = found.get("received_at")
    if arrival is None:
        problems.append("received_at missing")
    elif arrival != "TimestampType":
        problems.append(f"received_at is {arrival}, expected TimestampType")
    return problems


def _spark_type_name(arrow_type, physical_type: str | None) -> str:
    """The Spark type name Spark's Parquet reader gives a top-level column."""
    import pyarrow as pa

    t = pa.types
    if t.is_timestamp(arrow_type):
        utc = arrow_type.tz is not None or physical_type == "INT96"
        return "TimestampType" if utc else "TimestampNTZType"
    checks = [
        (t.is_int8, "ByteType"), (t.is_int16, "ShortType"), (t.is_int32, "IntegerType"),
        (t.is_int64, "LongType"), (t.is_uint8, "ShortType"), (t.is_uint16, "IntegerType"),
        (t.is_uint32, "LongType"), (t.is_uint64, "DecimalType"), (t.is_float32, "FloatType"),
        (t.is_float64, "DoubleType"), (t.is_boolean, "BooleanType"), (t.is_string, "StringType"),
        (t.is_large_string, "StringType"), (t.is_binary, "BinaryType"),
        (t.is_large_binary, "BinaryType"), (t.is_date, "DateType"), (t.is_decimal, "DecimalType"),
        (t.is_list, "ArrayType"), (t.is_large_list, "ArrayType"), (t.is_map, "MapType"),
        (t.is_struct, "StructType"),
    ]
    for test, name in checks:
        if test(arrow_type):
            return name
    return str(arrow_type)


def _open_parquet(path: str):
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pq.ParquetFile(local, filesystem=pafs.LocalFileSystem())
    uri = "s3://" + path[len("s3a://"):] if path.startswith("s3a://") else path
    fs, inner = pafs.FileSystem.from_uri(uri)
    return pq.ParquetFile(inner, filesystem=fs)


# What pyarrow and Spark say of a file whose content is no whole Parquet file.
_DAMAGE = re.compile("not a parquet file|magic bytes|footer length|file size is|deserialize thrift|TProtocol|FileMetaData|corrupt", re.IGNORECASE)


def is_damage(error: Exception) -> bool:
    """Whether an error lies in the file's content and not in reaching it, so that trying again is no use."""
    return bool(_DAMAGE.search(str(error)))


def _unreadable(error: Exception) -> str:
    return f"unreadable: {type(error).__name__}"


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per file: its problems as text (empty when it fits), or unchecked when
    the file system cannot be opened from this task."""
    for batch in batches:
        problems, checked = [], []
        for path in batch["path"]:
            try:
                footer = _open_parquet(path)
                physical = {c.name: c.physical_type for c in
                            (footer.schema.column(i) for i in range(len(footer.schema)))}
                types = {f.name: _spark_type_name(f.type, physical.get(f.name))
                         for f in footer.schema_arrow}
                problems.append("; ".join(type_problems(types)))
                checked.append(True)
            except Exception as error:
                damaged = is_damage(error)
                problems.append(_unreadable(error) if damaged else None)
                checked.append(damaged)
        yield pd.DataFrame({"path": batch["path"], "problems": problems, "checked": checked})


# Files per micro-batch unless the caller chooses: bounds the file list a batch
# brings to the driver and the footers it checks.
DEFAULT_FILES_PER_TRIGGER = 200
# Driver-side footer reads (only for unreadable file systems) run side by side.
_FOOTER_READERS = 16


def _batch_writer(spark: SparkSession, sink_path: str, rejects_path: str):
    def footer_problems(path: str) -> list[str]:
        try:
            return schema_problems(spark.read.parquet(path).schema)
        except Exception as error:
            # Only a damaged file is rejected. Any other error stops the batch, which is tried again.
            if not is_damage(error):
                raise
            return [_unreadable(error)]

    def write_batch(files: DataFrame, batch_id: int) -> None:
        # Footers of the batch's files are read by the executors in one job; the
        # answers (one row per file, bounded by maxFilesPerTrigger) come back here.
        read = files.select("path").mapInPandas(
            _read_footers, "path string, problems string, checked boolean"
        ).collect()
        found = {r["path"]: r["problems"].split("; ") if r["problems"] else []
                 for r in read if r["checked"]}
        unchecked = sorted(r["path"] for r in read if not r["checked"])
        if unchecked:
            # File systems the tasks cannot open are checked through Spark here.
            with ThreadPoolExecutor(max_workers=_FOOTER_READERS) as pool:
                found.update(zip(unchecked, pool.map(footer_problems, unchecked)))
        accepted, rejected = [], []
        for path, problems in sorted(found.items()):
            if problems:
                rejected.append((path, "; ".join(problems), batch_id))
            else:
                accepted.append(path)
        if accepted:
            # Names match without regard to case; the sink always uses the feed's spelling.
            rows = spark.read.parquet(*accepted).select(*[F.col(c).alias(c) for c in EVENT_COLUMNS])
            BatchSink(spark, sink_path).write(rows, batch_id)
        if rejected:
            for path, reason, _ in rejected:
                log.warning("rejected event file %s: %s", path, reason)
            BatchSink(spark, rejects_path).write(
                spark.createDataFrame([(p, r) for p, r, _ in rejected], "path string, reason string"),
                batch_id,
            )
    return write_batch


def ingest_event_files(spark: SparkSession, landing_path: str, sink_path: str,
                       checkpoint_path: str, rejects_path: str | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, file_glob: str = "*.parquet"):
    """Start (and, with ``available_now``, run to completion) the ingestion stream.

    Returns the StreamingQuery. ``landing_path`` is a folder that receives
    Parquet files; the checkpoint records which files were taken.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    files = reader.load(landing_path).select("path")
    writer = (
        files.writeStream.foreachBatch(
            _batch_writer(spark, sink_path, rejects_path or f"{sink_path.rstrip('/')}_rejected")
        )
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, sink_path: str) -> DataFrame:
    """The ingested rows of committed batches, without the batch column."""
    return BatchSink(spark, sink_path).read(EVENT_SCHEMA).select(*EVENT_COLUMNS)


def read_rejected(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Rejected files with their reason and batch."""
    return BatchSink(spark, rejects_path).read().withColumnRenamed("batch_id", "ingest_batch")
