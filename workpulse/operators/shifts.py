"""Shifts from clock-ins and clock-outs, and how they staff each location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import MICROS_PER_DAY, utc_date
from workpulse.operators.time_clock import CLOCK_IN, CLOCK_OUT

MICROS_PER_HOUR = 3_600_000_000


def paired_clock_events(events: DataFrame, max_hours: int = 12) -> DataFrame:
    """Every clock event of a user, and for a clock-in that starts a shift its clock-out.

    Returns ``user_id, created_at, event_action, location_id, clocked_out_at,
    paired``. A clock-in starts a shift if the user's next clock event is a
    clock-out at most ``max_hours`` later; both are then ``paired``. Equal clock
    events count once, at their smallest location; at equal times the clock-out
    comes first. Events without a user or a time are left out.
    """
    clock = events.where(F.col("event_action").isin(CLOCK_IN, CLOCK_OUT) & F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    once = clock.groupBy("user_id", "created_at", "event_action").agg(F.min("location_id").alias("location_id"))
    order = Window.partitionBy("user_id").orderBy("created_at", F.desc("event_action"))
    is_in, micros = F.col("event_action") == CLOCK_IN, F.unix_micros("created_at")
    in_time = lambda earlier, later: later - earlier <= max_hours * MICROS_PER_HOUR
    starts = is_in & (F.lead("event_action").over(order) == CLOCK_OUT) & in_time(micros, F.lead(micros).over(order))
    ends = ~is_in & (F.lag("event_action").over(order) == CLOCK_IN) & in_time(F.lag(micros).over(order), micros)
    return once.select(
        "user_id", "created_at", "event_action", "location_id",
        F.when(starts, F.lead("created_at").over(order)).alias("clocked_out_at"), F.coalesce(starts | ends, F.lit(False)).alias("paired"),
    )


def shift_staffing(shifts: DataFrame) -> DataFrame:
    """Hours worked and peak staff per location and UTC day from ``location_id, clocked_in_at, clocked_out_at``.

    A shift belongs to every day on which a part of it lies and ends just before
    its clock-out. NULL is an ordinary location.
    """
    start, end = F.unix_micros("clocked_in_at"), F.unix_micros("clocked_out_at")
    last_day = utc_date(F.timestamp_micros(end - 1))
    days = shifts.withColumn("day", F.explode(F.sequence(utc_date("clocked_in_at"), last_day)))
    midnight = F.unix_date("day").cast("long") * MICROS_PER_DAY
    parts = days.select("location_id", "day", F.greatest(start, midnight).alias("a"), F.least(end, midnight + MICROS_PER_DAY).alias("b"))
    # Staff changes only where a shift begins or ends; both at one moment cancel out.
    changes = parts.select("location_id", "day", F.explode(F.array(
        F.struct(F.col("a").alias("at"), F.lit(1).alias("staff"), (F.col("b") - F.col("a")).alias("worked")),
        F.struct(F.col("b").alias("at"), F.lit(-1).alias("staff"), F.lit(0).cast("long").alias("worked")),
    )).alias("c"))
    moments = changes.groupBy("location_id", "day", "c.at").agg(F.sum("c.staff").alias("staff"), F.sum("c.worked").alias("worked"))
    running = F.sum("staff").over(Window.partitionBy("location_id", "day").orderBy("at"))
    return moments.withColumn("running", running).groupBy("location_id", "day").agg(
        (F.sum("worked") / MICROS_PER_HOUR).alias("worked_hours"), F.max("running").alias("peak_staff")
    )


# DuckDB statement over the stored feed that states what the shift job returns.
SHIFT_STAFFING_SQL = """
WITH clock AS (
  SELECT user_id, created_at, event_action, min(location_id) AS location_id FROM usage_events
  WHERE event_action IN ('clock_in', 'clock_out') AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), followed AS (
  SELECT *, lead(event_action) OVER w AS next_action, lead(created_at) OVER w AS ends
  FROM clock WINDOW w AS (PARTITION BY user_id ORDER BY created_at, event_action DESC)
), shifts AS (
  SELECT location_id, created_at AT TIME ZONE 'UTC' AS a, ends AT TIME ZONE 'UTC' AS b FROM followed
  WHERE event_action = 'clock_in' AND next_action = 'clock_out' AND ends - created_at <= INTERVAL 12 HOUR
), days AS (
  SELECT location_id, CAST(unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS DATE) AS day, a, b
  FROM shifts
), parts AS (
  SELECT location_id, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM days
)
SELECT p.location_id, p.day, (SELECT sum(epoch_us(b) - epoch_us(a)) FROM parts q
         WHERE q.location_id IS NOT DISTINCT FROM p.location_id AND q.day = p.day) / 3600000000.0 AS worked_hours,
       max(staff) AS peak_staff
FROM (SELECT x.location_id, x.day, x.a, count(*) AS staff FROM (SELECT DISTINCT location_id, day, a FROM parts) x
      JOIN parts y ON y.location_id IS NOT DISTINCT FROM x.location_id AND y.day = x.day AND y.a <= x.a AND y.b > x.a GROUP BY ALL) p
GROUP BY p.location_id, p.day
"""
