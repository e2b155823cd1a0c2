"""Open time-clock sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same, events_frame, spark_rows
from workpulse.operators.time_clock import OPEN_CLOCK_INS_SQL, open_clock_ins
from workpulse.plans import warehouse as W


def test_matches_duckdb(spark, mid_dir, duck_mid, odd_dir, duck_odd):
    assert_same(W.open_clock_ins(spark, mid_dir), duck_mid, OPEN_CLOCK_INS_SQL)
    assert_same(W.open_clock_ins(spark, odd_dir), duck_odd, OPEN_CLOCK_INS_SQL)


def test_hand_built_sessions(spark):
    # Made-up shifts: user 1 closes one session and leaves one open; a clock-out
    # at the same instant closes a clock-in; user 3 never clocks out; the next
    # day's clock-out does not close user 4's session.
    rows = [
        (1, 1, 1, "2024-02-01 08:00:00", "x", "clock_in", "ios"),
        (1, 1, 1, "2024-02-01 12:00:00", "x", "clock_out", "ios"),
        (1, 1, 1, "2024-02-01 13:00:00", "x", "clock_in", "ios"),
        (1, 1, 2, "2024-02-01 09:00:00", "x", "clock_in", "ios"),
        (1, 1, 2, "2024-02-01 09:00:00", "x", "clock_out", "ios"),
        (1, 1, 3, "2024-02-01 07:00:00", "x", "clock_in", "web"),
        (1, 1, 4, "2024-02-01 23:00:00", "x", "clock_in", "web"),
        (1, 1, 4, "2024-02-02 01:00:00", "x", "clock_out", "web"),
        (1, 1, None, "2024-02-01 07:00:00", "x", "clock_in", "web"),
        (1, 1, 5, None, "x", "clock_in", "web"),
    ]
    got = {(r["user_id"], str(r["day"])): (r["clock_ins"], r["open_clock_ins"])
           for r in open_clock_ins(events_frame(spark, rows)).collect()}
    assert got == {(1, "2024-02-01"): (2, 1), (2, "2024-02-01"): (1, 0),
                   (3, "2024-02-01"): (1, 1), (4, "2024-02-01"): (1, 1)}


def test_hot_user_day_is_counted_whole(spark):
    # One user-day holds most of the rows: alternating clock-ins and clock-outs.
    n = 30000
    hot = spark.range(n).select(
        F.lit(1).cast("int").alias("company_id"), F.lit(1).cast("int").alias("location_id"),
        F.lit(42).cast("int").alias("user_id"),
        F.timestamp_micros(F.lit(1706745600000000) + F.col("id") * 1000).alias("created_at"),
        F.lit("x").alias("product_area"),
        F.when(F.col("id") % 2 == 0, "clock_in").otherwise("clock_out").alias("event_action"),
        F.lit("ios").alias("device_os"),
        F.timestamp_micros(F.lit(1706745600000000) + F.col("id") * 1000).alias("received_at"),
    )
    got = spark_rows(open_clock_ins(hot))
    # The day ends with a clock-out, so no clock-in stays open.
    assert got == [(42, dt.date(2024, 2, 1), n // 2, 0)]
