"""Clock-ins that stay without a clock-out, reported while events arrive.

Each micro-batch appends its clock events to a log, and then judges the clock-ins
whose time ran out since the batch before. Every clock-in runs out once, so it is
reported at most once, and a batch that is repeated after a stop gives the same
reports again in place of its own earlier ones. Nothing is held in memory between
batches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType, TimestampType

from workpulse.functions.dates import utc_month_start
from workpulse.operators.time_clock import CLOCK_IN, CLOCK_OUT
from workpulse.streaming.batch_sink import BATCH_COLUMN, BatchSink
from workpulse.streaming.live_reports import read_event_stream

MICROS_PER_HOUR = 3_600_000_000
#: Earlier than any event.
NEVER = -(2**63)
#: Clock events in microseconds since 1970. A row without an action tells a batch's latest receipt.
LOG_SCHEMA = (
    StructType().add("user_id", IntegerType()).add("created", LongType()).add("received", LongType()).add("event_action", StringType())
)
REPORT_SCHEMA = StructType().add("user_id", IntegerType()).add("clocked_in_at", TimestampType())


def overdue_clock_ins(log: DataFrame, since: int, until: int, hours: int = 12) -> DataFrame:
    """Clock-ins that arrived from ``since`` and before ``until`` and were not closed within ``hours``.

    ``log`` has the columns of ``LOG_SCHEMA``. A clock-in counts from its first
    arrival. Any clock-out of the user closes it that is not earlier and was
    received in time.
    """
    due = (
        log.where((F.col("event_action") == CLOCK_IN) & (F.col("received") >= since) & (F.col("received") < until))
        .groupBy("user_id", "created")
        .agg(F.min("received").alias("arrived"))
    )
    first = due.agg(F.min("created")).first()[0]
    # No event arrives before it happens, so older arrivals cannot matter and their files are skipped.
    others = log.where(F.col("event_action").isNotNull() & (F.col("received") >= F.lit(first).cast("long")))
    closes = (
        (F.col("other.event_action") == CLOCK_OUT)
        & (F.col("other.created") >= F.col("due.created"))
        & (F.col("other.received") <= F.col("due.arrived") + hours * MICROS_PER_HOUR)
    )
    came_before = (
        (F.col("other.event_action") == CLOCK_IN)
        & (F.col("other.created") == F.col("due.created"))
        & (F.col("other.received") < F.col("due.arrived"))
    )
    open_ = due.alias("due").join(others.alias("other"), (F.col("due.user_id") == F.col("other.user_id")) & (closes | came_before), "left_anti")
    return open_.select("user_id", F.timestamp_micros("created").alias("clocked_in_at"))


def live_open_shifts(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str, hours: int = 12,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Report each clock-in that is still open ``hours`` after it arrived, as soon as any later event shows it.

    Files must arrive in the order in which their events were received; inside a
    file any order will do. ``reported_shifts`` reads the reports.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        log, reports = BatchSink(rows.sparkSession, f"{sink_path}/log"), BatchSink(rows.sparkSession, f"{sink_path}/reports")
        created, received = F.unix_micros("created_at").alias("created"), F.unix_micros("received_at").alias("received")
        clock = rows.where(
            F.col("event_action").isin(CLOCK_IN, CLOCK_OUT) & F.col("user_id").isNotNull() & (F.col("created_at") <= F.col("received_at"))
        ).select("user_id", created, received, "event_action")
        latest = rows.agg(F.max(F.unix_micros("received_at")).alias("received")).select(
            F.lit(None).cast("int").alias("user_id"), F.lit(None).cast("long").alias("created"), "received", F.lit(None).cast("string").alias("event_action")
        )
        log.write(clock.union(latest), batch_id)
        seen = log.read(LOG_SCHEMA, before=batch_id + 1)
        ends = seen.where(F.col("event_action").isNull()).agg(
            F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("received"))).alias("before"), F.max("received").alias("now")
        ).first()
        if ends.now is not None:
            # Before the first events nothing was judged.
            since = NEVER if ends.before is None else ends.before - hours * MICROS_PER_HOUR
            reports.write(overdue_clock_ins(seen, since, ends.now - hours * MICROS_PER_HOUR, hours), batch_id)

    writer = read_event_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint_path)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def reported_shifts(spark: SparkSession, sink_path: str) -> DataFrame:
    """``user_id, clocked_in_at`` of every clock-in reported so far."""
    return BatchSink(spark, f"{sink_path}/reports").read(REPORT_SCHEMA).drop(BATCH_COLUMN)


def months_in_order(events: DataFrame) -> Iterator[DataFrame]:
    """The events of each month of receipt, earliest first, to replay a stored feed as it arrived."""
    month = utc_month_start("received_at")
    for row in events.select(month.alias("month")).distinct().orderBy("month").collect():
        yield events.where(month == F.lit(row.month))


# DuckDB statement over the stored feed that states what has been reported in the end.
LIVE_OPEN_SHIFTS_SQL = """
WITH clock AS (
  SELECT * FROM usage_events
  WHERE event_action IN ('clock_in', 'clock_out') AND user_id IS NOT NULL AND created_at <= received_at
), started AS (
  SELECT user_id, created_at, min(received_at) AS arrived FROM clock WHERE event_action = 'clock_in' GROUP BY ALL
)
SELECT user_id, created_at AS clocked_in_at FROM started s
WHERE arrived + INTERVAL 12 HOUR < (SELECT max(received_at) FROM usage_events) AND NOT EXISTS (
  SELECT 1 FROM clock o WHERE o.event_action = 'clock_out' AND o.user_id = s.user_id AND o.created_at >= s.created_at
   AND o.received_at <= s.arrived + INTERVAL 12 HOUR)
"""
