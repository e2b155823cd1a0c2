"""Reports kept current while events arrive, with restartable state.

The counts are Structured Streaming aggregations: the state store holds one
running value per key (every location, location-device pair or company), and
the checkpoint records progress and state, so a stop and restart neither loses
nor repeats rows. No watermark is set: late rows count like any other, as the
reports require, which keeps one state entry per key for the life of the query.

Outputs are written per micro-batch through ``BatchSink``: every attempt of a
batch lands in its own folder and readers take one committed attempt per
batch, so a replayed batch is never counted twice and nothing is overwritten:

* update-mode reports write the keys that changed in the batch; the current
  table is, per key, the row of the latest batch. Every ``snapshot_every``
  batches the batch writes the whole current table instead and records a
  snapshot marker, so readers only read from the latest snapshot on;
* the busiest-locations report runs in complete mode, where Spark ranks the
  full state after each batch, and writes that batch's top n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.operators.reports import (
    check_row_limit,
    events_by_location_device,
    first_week_activity,
)
from workpulse.schema import EVENT_SCHEMA
from workpulse.streaming.batch_sink import BATCH_COLUMN, BatchSink


def read_event_stream(spark: SparkSession, source_path: str,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Events as a stream of Parquet files arriving in the folder ``source_path``.

    ``file_glob`` keeps only matching file names, e.g. one table's file in a
    folder that holds several tables.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


SNAPSHOT_EVERY = 50


def _latest(written: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), BATCH_COLUMN)
    return written.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values]
    )


def _write_versioned(sink_path: str, keys: Sequence[str] = (), values: Sequence[str] = (),
                     snapshot_every: int | None = None):
    def write_batch(rows: DataFrame, batch_id: int) -> None:
        sink = BatchSink(rows.sparkSession, sink_path)
        snapshot = bool(snapshot_every) and batch_id > 0 and batch_id % snapshot_every == 0
        if snapshot:
            earlier = sink.read(rows.schema, since=sink.last_snapshot(batch_id), before=batch_id)
            # Current rows before this batch, overridden by this batch's rows.
            rows = _latest(
                earlier.unionByName(rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))),
                keys, values,
            )
        sink.write(rows, batch_id, snapshot=snapshot)
    return write_batch


def _run(frame: DataFrame, mode: str, sink_path: str, checkpoint_path: str,
         available_now: bool, keys: Sequence[str] = (), values: Sequence[str] = (),
         snapshot_every: int | None = None):
    writer = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(_write_versioned(sink_path, keys, values, snapshot_every))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def live_location_device_counts(spark: SparkSession, source_path: str, sink_path: str,
                                checkpoint_path: str, available_now: bool = True,
                                max_files_per_trigger: int | None = None,
                                file_glob: str | None = None,
                                snapshot_every: int = SNAPSHOT_EVERY):
    """Keep per-(location, device) event counts current; NULL is an ordinary key."""
    events = read_event_stream(spark, source_path, max_files_per_trigger, file_glob)
    return _run(events_by_location_device(events), "update", sink_path, checkpoint_path,
                available_now, ["location_id", "device_os"], ["total_events"], snapshot_every)


def live_first_week_activity(spark: SparkSession, source_path: str, sink_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             file_glob: str | None = None,
                             snapshot_every: int = SNAPSHOT_EVERY):
    """Keep each company's first-week timesheet flag current; it never turns back."""
    events = read_event_stream(spark, source_path, max_files_per_trigger, file_glob)
    return _run(first_week_activity(events), "update", sink_path, checkpoint_path,
                available_now, ["company_id"], ["timesheets_active_first_week"], snapshot_every)


def live_top_locations(spark: SparkSession, source_path: str, sink_path: str,
                       checkpoint_path: str, n: int = 20, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       file_glob: str | None = None):
    """Keep the ``n`` busiest locations current; counts of all locations stay in state."""
    check_row_limit(n)
    events = read_event_stream(spark, source_path, max_files_per_trigger, file_glob)
    ranked = (
        events.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.col("total_count").desc(), F.col("location_id").asc())
        .limit(n)
    )
    return _run(ranked, "complete", sink_path, checkpoint_path, available_now)


def live_unique_events(spark: SparkSession, source_path: str, sink_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       file_glob: str | None = None):
    """Append each event the first time it arrives; deliveries equal in all columns are dropped.

    A repeat may come in any later batch and after a restart, and late events
    count, so the state keeps every distinct event. ``ingest.read_ingested`` reads
    the table.
    """
    events = read_event_stream(spark, source_path, max_files_per_trigger, file_glob)
    return _run(events.dropDuplicates(), "append", sink_path, checkpoint_path, available_now)


def latest_by_key(spark: SparkSession, sink_path: str, keys: Sequence[str],
                  values: Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """Current rows of an update-mode output: per key, the values of its latest batch,
    reading only from the latest snapshot on. With ``schema``, an output that has
    received no events reads as empty."""
    sink = BatchSink(spark, sink_path)
    return _latest(sink.read(schema, since=sink.last_snapshot()), keys, values)


def latest_snapshot(spark: SparkSession, sink_path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Rows of the latest batch of a complete-mode output."""
    sink = BatchSink(spark, sink_path)
    last = sink.commits().agg(F.max(BATCH_COLUMN)).first()[0]
    return sink.read(schema, since=last if last is not None else 0).drop(BATCH_COLUMN)
