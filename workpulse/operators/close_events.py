"""Events of one user that lie minutes apart: events sent again, and logins in two places at once.

Both reports look for partners within a few minutes. Time is cut into spans of
that length, so that partners always meet in one span or in neighbouring ones
and an ordinary join on user and span finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import MICROS_PER_DAY, utc_date

#: All that describes an event but for its time of receipt.
_SENT = ["company_id", "location_id", "user_id", "created_at", "product_area", "event_action", "device_os"]
#: Columns in which an event sent again agrees with the first, unless one of the two lacks the value.
_MAY_LACK = ["company_id", "location_id", "product_area", "device_os"]


def _span(micros: int) -> Column:
    """Number of the time span of an event; exact, as whole numbers are divided."""
    return F.expr(f"(unix_micros(created_at) - pmod(unix_micros(created_at), {micros}L)) div {micros}L")


def _with_neighbour(known: DataFrame, micros: int) -> DataFrame:
    """Rows that may have another row of the same user and action at most ``micros`` away.

    Rows are put in order day by day, so that no user's whole history meets in one
    task; those close to midnight are kept, as their neighbour may be in the other day.
    """
    at = F.unix_micros("created_at")
    in_order = Window.partitionBy("user_id", "event_action", "_day").orderBy("created_at")
    clock = F.pmod(at, F.lit(MICROS_PER_DAY))
    near = (
        (at - F.unix_micros(F.lag("created_at").over(in_order)) <= micros)
        | (F.unix_micros(F.lead("created_at").over(in_order)) - at <= micros)
        | (clock <= micros) | (clock >= MICROS_PER_DAY - micros)
    )
    return known.withColumn("_day", utc_date("created_at")).withColumn("_near", near).where("_near").drop("_day", "_near")


def near_repeat_events(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Events that repeat one received earlier, with another time or a missing field.

    An event repeats another of the same user and action if their times lie at
    most ``minutes`` apart and company, location, area and device agree wherever
    both have them. Returns the columns of the event and ``first_received_at``,
    the earliest receipt among the events that it repeats. Rows equal in all
    columns are one event; events without user, action or time are left out.

    Events without a neighbour in time are left out before the join, as they repeat
    nothing. Events that differ only in their receipt are reduced to the earliest,
    so that a client that sends the same event all day costs one row in the join.
    """
    micros = minutes * 60_000_000
    known = events.where(F.col("user_id").isNotNull() & F.col("event_action").isNotNull() & F.col("created_at").isNotNull())
    known = _with_neighbour(known.select(*_SENT, "received_at"), micros)
    sent = known.groupBy(*_SENT).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).withColumn("span", _span(micros))
    around = sent.withColumn("span", F.explode(F.array(*(F.col("span") + step for step in (-1, 0, 1)))))
    same = F.lit(True)
    for name in ("user_id", "event_action", "span"):
        same &= F.col(f"own.{name}") == F.col(f"other.{name}")
    for name in _MAY_LACK:
        same &= F.coalesce(F.col(f"own.{name}") == F.col(f"other.{name}"), F.lit(True))
    apart = F.abs(F.unix_micros("own.created_at") - F.unix_micros("other.created_at"))
    # Each event is among its own partners, so none is lost here.
    firsts = (
        sent.alias("own").join(around.alias("other"), same & (apart <= micros))
        .groupBy(*(F.col(f"own.{name}").alias(name) for name in _SENT))
        .agg(F.min("other.first").alias("first_received_at"), F.max("own.last").alias("last"))
        .where("first_received_at < last").drop("last")
    )
    whole = F.lit(True)
    for name in _SENT:
        whole &= F.col(f"event.{name}").eqNullSafe(F.col(f"known.{name}"))
    found = known.distinct().alias("event").join(firsts.alias("known"), whole)
    return found.where("known.first_received_at < event.received_at").select("event.*", "known.first_received_at")


def shared_logins(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Pairs of locations where one user was active on different devices at most ``minutes`` apart.

    Returns ``user_id, location_a, location_b, day_count``: the UTC dates on
    which that began. Case and surrounding blanks of a device do not matter;
    events without user, location, time or device are left out. ``minutes`` must
    divide a day. Per time span only the first and last event of each location
    and device are compared, so busy users do not multiply.
    """
    micros = minutes * 60_000_000
    if MICROS_PER_DAY % micros:
        raise ValueError(f"{minutes} minutes do not divide a day")
    device = F.lower(F.regexp_replace("device_os", r"^[\s\u00A0]+|[\s\u00A0]+\z", ""))
    used = (
        events.where(F.col("user_id").isNotNull() & F.col("location_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", "location_id", device.alias("device"), _span(micros).alias("span"), F.unix_micros("created_at").alias("at"))
        .where(F.col("device") != "")
        .groupBy("user_id", "span", "location_id", "device")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    # The later event lies in the same span, where all are close enough, or in the next.
    later = used.withColumn("before", F.explode(F.array(F.col("span"), F.col("span") - 1)))
    clash = (
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a.span") == F.col("b.before"))
        & (F.col("a.location_id") != F.col("b.location_id"))
        & (F.col("a.device") != F.col("b.device"))
        & ((F.col("a.span") == F.col("b.span")) | (F.col("b.first") - F.col("a.last") <= micros))
    )
    day = F.floor(F.col("a.span") / (MICROS_PER_DAY // micros))
    return (
        used.alias("a").join(later.alias("b"), clash)
        .select(
            "a.user_id", F.least("a.location_id", "b.location_id").alias("location_a"),
            F.greatest("a.location_id", "b.location_id").alias("location_b"), day.alias("day"),
        )
        .distinct()
        .groupBy("user_id", "location_a", "location_b")
        .agg(F.count(F.lit(1)).alias("day_count"))
    )


# DuckDB statements over the stored feed that state what the reports return.
NEAR_REPEAT_EVENTS_SQL = """
WITH known AS (
  SELECT DISTINCT * FROM usage_events WHERE user_id IS NOT NULL AND event_action IS NOT NULL AND created_at IS NOT NULL
)
SELECT e.company_id, e.location_id, e.user_id, e.created_at, e.product_area, e.event_action, e.device_os, e.received_at,
       min(o.received_at) AS first_received_at
FROM known e JOIN known o ON e.user_id = o.user_id AND e.event_action = o.event_action AND o.received_at < e.received_at
 AND o.created_at BETWEEN e.created_at - INTERVAL 5 MINUTE AND e.created_at + INTERVAL 5 MINUTE
 AND coalesce(e.company_id = o.company_id, true) AND coalesce(e.location_id = o.location_id, true)
 AND coalesce(e.product_area = o.product_area, true) AND coalesce(e.device_os = o.device_os, true)
GROUP BY ALL
"""

SHARED_LOGINS_SQL = r"""
WITH used AS (
  SELECT DISTINCT user_id, location_id, created_at,
         lower(regexp_replace(device_os, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS device
  FROM usage_events WHERE user_id IS NOT NULL AND location_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT a.user_id, least(a.location_id, b.location_id) AS location_a, greatest(a.location_id, b.location_id) AS location_b,
       count(DISTINCT CAST(a.created_at AT TIME ZONE 'UTC' AS DATE)) AS day_count
FROM used a JOIN used b ON a.user_id = b.user_id AND a.location_id <> b.location_id AND a.device <> b.device
 AND b.created_at BETWEEN a.created_at AND a.created_at + INTERVAL 5 MINUTE
WHERE a.device <> '' AND b.device <> ''
GROUP BY ALL
"""
