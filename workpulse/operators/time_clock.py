"""Sessions of users: clock-ins with no clock-out after them, and spans of continuous use.

A clock-in is open when the same user has no clock-out at or after it on the
same UTC day. The last clock-out per (user, day) is an ordinary partial
aggregate, joined back to the clock-ins. A (user, day) that holds a large share
of the clock-ins is split by Spark's adaptive skew join, as it has one row on the
other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import utc_date

CLOCK_IN = "clock_in"
CLOCK_OUT = "clock_out"


def open_clock_ins(events: DataFrame) -> DataFrame:
    """Per user and UTC day with a clock-in: ``clock_ins`` and ``open_clock_ins``.

    Events without a user or a time take no part.
    """
    timed = events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", utc_date("created_at").alias("day"), "created_at", "event_action"
    )
    last_out = (
        timed.where(F.col("event_action") == F.lit(CLOCK_OUT))
        .groupBy("user_id", "day")
        .agg(F.max("created_at").alias("last_out"))
    )
    clock_ins = timed.where(F.col("event_action") == F.lit(CLOCK_IN)).select(
        "user_id", "day", "created_at"
    )
    paired = clock_ins.join(last_out, ["user_id", "day"], "left")
    still_open = F.col("last_out").isNull() | (F.col("created_at") > F.col("last_out"))
    return paired.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("clock_ins"),
        F.count_if(still_open).alias("open_clock_ins"),
    )


def with_session(instants: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``_session``, which numbers each user's sessions, to rows with one ``created_at`` each."""
    in_order = Window.partitionBy("user_id").orderBy("created_at")
    micros = F.unix_micros("created_at")
    pause = micros - F.lag(micros).over(in_order)
    starts = F.coalesce(pause > F.lit(gap_minutes * 60_000_000), F.lit(True)).cast("int")
    return instants.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))


def _joined(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Spans ``start, end, n`` of the same keys joined where the pause between them is at most the gap."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    starts = F.coalesce(pause > F.lit(gap_minutes * 60_000_000), F.lit(True)).cast("int")
    numbered = spans.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")).drop("_run")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in sessions: a longer pause than ``gap_minutes`` starts the next.

    Returns ``user_id, session_start, session_end, event_count``. Events without a
    user or a time are left out. Events are reduced to one row per user and
    instant before they are put in order, so repeated deliveries stay cheap. They
    are joined within each day first: what is left of a day is at most one span per
    pause, however busy the user is.
    """
    instants = (
        events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", "created_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = instants.select("user_id", F.col("created_at").alias("start"), F.col("created_at").alias("end"), "n")
    days = spans.withColumn("day", utc_date("start"))
    return _joined(_joined(days, ["user_id", "day"], gap_minutes), ["user_id"], gap_minutes).select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("n").alias("event_count")
    )


# DuckDB statements over the stored feed that state what the reports return.
USER_SESSIONS_SQL = """
WITH timed AS (
  SELECT user_id, created_at, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM usage_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM timed
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, session
"""

OPEN_CLOCK_INS_SQL = """
WITH timed AS (
  SELECT user_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, created_at, event_action
  FROM usage_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), last_out AS (
  SELECT user_id, day, max(created_at) AS last_out FROM timed
  WHERE event_action = 'clock_out' GROUP BY user_id, day
)
SELECT i.user_id, i.day, count(*) AS clock_ins,
       count(*) FILTER (WHERE o.last_out IS NULL OR i.created_at > o.last_out) AS open_clock_ins
FROM timed i LEFT JOIN last_out o ON i.user_id = o.user_id AND i.day = o.day
WHERE i.event_action = 'clock_in'
GROUP BY i.user_id, i.day
"""
