"""Reports on accounts, deliveries and shifts over time: DuckDB statements and rows built by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, duck_rows, events_frame, spark_rows, utc
from workpulse.functions.dates import MICROS_PER_DAY
from workpulse.operators import accounts, activity, delivery, dependencies, shifts, time_clock
from workpulse.plans import warehouse as W
from workpulse.schema import EVENT_SCHEMA
from workpulse.sources.tables import VersionedTable


@pytest.fixture(params=["mid", "odd"])
def stored(request):
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(f"duck_{request.param}")


def test_reports_match_duckdb(spark, stored):
    folder, duck = stored
    assert_same(W.unusual_activity_days(spark, folder), duck, activity.UNUSUAL_ACTIVITY_DAYS_SQL)
    assert_same(W.column_dependencies(spark, folder), duck, dependencies.COLUMN_DEPENDENCIES_SQL)
    assert_same(W.shift_staffing_job(spark, folder), duck, shifts.SHIFT_STAFFING_SQL)
    assert_same(W.live_unique_events(spark, folder), duck, "SELECT DISTINCT * FROM usage_events")


def test_drift_stays_within_its_error(spark, stored):
    folder, duck = stored
    got = {r[:3]: r[3] for r in spark_rows(W.delivery_drift(spark, folder))}
    want = {r[:3]: r[3] for r in duck_rows(duck, delivery.DELIVERY_DRIFT_SQL)}
    assert got.keys() == want.keys()
    for key, drift in want.items():
        assert got[key] == pytest.approx(drift, abs=0.01 if key[1] == "delivery_delay" else 1e-6)


def received(spark, rows):
    """Events of (company, received text); all else is made up."""
    return spark.createDataFrame([(c, 1, 1, utc(at), "a", "view", "ios", utc(at)) for c, at in rows], EVENT_SCHEMA)


def test_drift_of_new_values_and_delays(spark):
    rows = []
    for day in range(1, 4):
        for n in range(10):
            at = dt.datetime(2024, 1, day, 12, n, tzinfo=dt.timezone.utc)
            late = dt.timedelta(hours=1 if day == 3 else 0, seconds=1)
            rows.append((1, 1, 1, None if day == 2 else at - late, "new" if day == 3 and n < 5 else "old", None, "ios", at))
    got = {(r.day.day, r.measure): r.drift for r in delivery.delivery_drift(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {
        (2, "product_area"): 0.0, (2, "event_action"): 0.0, (2, "device_os"): 0.0, (2, "delivery_delay"): None,
        (3, "product_area"): 0.5, (3, "event_action"): 0.0, (3, "device_os"): 0.0, (3, "delivery_delay"): 1.0,
    }


def test_unusual_days_follow_the_weekday(spark):
    rows, start = [], dt.date(2024, 1, 1)
    for day in range(71):
        date = start + dt.timedelta(days=day)
        # Quiet weekends are usual; one Wednesday is silent and one Sunday is busy.
        n = {58: 0, 69: 30}.get(day, 0 if date.weekday() > 4 else 24)
        rows += [(1, f"{date} 10:00:00")] * n
        # Nine weeks of one event; then none, which is still near 1.
        rows += [(2, f"{date} 23:59:59")] * (day < 63)
    rows.append((None, "2024-03-11 00:00:00"))
    got = sorted(tuple(r) for r in activity.unusual_activity_days(received(spark, rows)).collect())
    assert got == [(1, dt.date(2024, 2, 28), 0, 24.0), (1, dt.date(2024, 3, 10), 30, 0.0)]


def test_lapse_risk_is_higher_for_quiet_accounts_and_ignores_later_events(spark):
    draw, rows = random.Random(3), []
    for company in range(300):
        # The quieter half often stops for good.
        rate, stop = (0.1, draw.choice((60, 95, 130))) if company % 2 else (1.0, 130)
        rows += [(company, f"{dt.date(2024, 1, 1) + dt.timedelta(days=day)} 09:00:00") for day in range(stop) if draw.random() < rate]
    feed = received(spark, rows + [(None, "2024-05-20 00:00:00")])
    got = {r.company_id: r for r in activity.account_lapse_risk(feed).collect()}
    assert all(0 <= r.lapse_risk <= 1 for r in got.values())
    gone, stayed = ([r.lapse_risk for r in got.values() if r.lapsed == lapsed] for lapsed in (True, False))
    assert sum(a > b for a in gone for b in stayed) > 0.8 * len(gone) * len(stayed) > 0
    cutoff = int(utc("2024-05-20 00:00:00").timestamp()) * 10**6 - 30 * MICROS_PER_DAY
    earlier = feed.where((F.unix_micros("received_at") <= cutoff) | F.col("company_id").isNull())
    again = {r.company_id: r for r in activity.account_lapse_risk(earlier).collect()}
    assert {c: r.lapse_risk for c, r in again.items()} == pytest.approx({c: r.lapse_risk for c, r in got.items()}, abs=1e-6)
    assert all(r.lapsed for r in again.values())
    assert activity.account_lapse_risk(feed.limit(0)).count() == 0


def test_lapse_risk_is_scored_without_the_fitted_model(spark):
    from tests.test_plans import formatted

    # Made-up accounts, every third of which stops early; a model in the plan would take its session along to the tasks.
    rows = [(c, f"{dt.date(2024, 1, 1) + dt.timedelta(days=day)} 09:00:00") for c in range(30) for day in range(0, 60 if c % 3 else 40 + c, 2 + c % 5)]
    rows += [(c, f"2024-03-{day:02} 09:00:00") for c in range(10) for day in range(1, 29)]
    assert "UDF" not in formatted(activity.account_lapse_risk(received(spark, rows)))


def test_dependencies_with_planted_exceptions(spark):
    rows = [(i % 5, i % 10, i, "2024-01-01 00:00:00", str(i % 7), "x" if i else "y", None) for i in range(100)]
    rows += [(9, 3, 200, "2024-01-01 00:00:00", None, "x", None)] * 3
    got = {(tuple(r.determinants), r.dependent): (r.row_count, round(r.error, 4)) for r in
           dependencies.column_dependencies(events_frame(spark, rows)).collect()}
    # Each location has one account but for one row; repeated rows count once.
    assert got[(("location_id",), "company_id")] == (101, round(1 / 101, 4))
    assert not any("user_id" in determinants or dependent == "device_os" for determinants, dependent in got)


def test_hopeless_dependencies_are_left_out_before_they_are_counted(spark):
    rows = [(i % 5, i % 10, i % 50, "2024-01-01 00:00:00", str(i % 7), str(i % 3), None) for i in range(300)]
    columns = ("company_id", "location_id", "user_id", "product_area", "event_action")
    combined = events_frame(spark, rows).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    candidates = [(("location_id",), "company_id"), (("company_id",), "location_id"), (("user_id",), "location_id"), (("user_id",), "product_area")]
    assert dependencies._possible(combined, columns, candidates, 0.05) == [candidates[0], candidates[2]]


def test_shifts_split_at_midnight_and_set_aside_what_has_no_partner(spark, tmp_path):
    from workpulse.plans import jobs

    clock = lambda user, at, action, location=1: (1, location, user, f"2024-01-{at}:00", "Time Clock", action, "ios")
    rows = [
        clock(1, "01 22:00", "clock_in"), clock(1, "02 02:00", "clock_out", 5), clock(1, "02 02:00", "clock_in"), clock(1, "02 14:00", "clock_out"),
        clock(2, "02 13:00", "clock_in"), clock(2, "02 13:00", "clock_in", None), clock(2, "02 15:00", "clock_out"), clock(2, "02 16:00", "clock_out"),
        clock(3, "03 00:00", "clock_in", None), clock(3, "03 12:01", "clock_out"), clock(4, "02 15:00", "clock_in"), clock(4, "03 00:00", "clock_out"),
        clock(5, "04 08:00", "clock_in"), clock(5, "04 09:00", "clock_in", None), clock(5, "04 10:00", "clock_out"), clock(None, "04 10:00", "clock_out"),
    ]
    path, out = str(tmp_path / "feed"), str(tmp_path / "out")
    events_frame(spark, rows).write.parquet(path)
    day = lambda n: dt.date(2024, 1, n)
    for _ in range(2):
        got = {(r.location_id, r.day): (r.worked_hours, r.peak_staff) for r in jobs.shift_staffing_job(spark, path, out).collect()}
        assert got == {(1, day(1)): (2.0, 1), (1, day(2)): (2.0 + 12.0 + 2.0 + 9.0, 2), (None, day(4)): (1.0, 1)}
    alone = VersionedTable(spark, f"{out}/unpaired").read().collect()
    assert sorted((r.user_id, r.created_at.day, r.event_action) for r in alone) == [
        (2, 2, "clock_out"), (3, 3, "clock_in"), (3, 3, "clock_out"), (5, 4, "clock_in")
    ]


def test_sessions_and_dormant_locations_at_their_limits(spark):
    at = lambda text: (1, 1, 7, f"2024-01-01 {text}", "a", "view", "ios")
    sessions = time_clock.user_sessions(events_frame(spark, [at("10:00:00"), at("10:30:00"), at("11:00:01"), at("11:00:01")])).collect()
    assert sorted((r.session_start.minute, r.event_count) for r in sessions) == [(0, 2), (0, 2)]
    rows = [
        # Exactly 30 days of silence is not dormant; a microsecond more is. Equal owners go to the smaller id.
        (4, 10, "2024-03-01 00:00:00"), (3, 11, "2024-02-29 23:59:59"), (2, 11, "2024-01-01 00:00:00"), (None, 11, "2024-01-02 00:00:00"),
        (None, 12, "2024-01-01 00:00:00"), (4, None, "2024-01-01 00:00:00"), (4, 13, "2024-03-31 00:00:00"),
    ]
    feed = spark.createDataFrame([(c, place, 1, None, "a", "view", "ios", utc(when)) for c, place, when in rows], EVENT_SCHEMA)
    got = sorted((r.location_id, r.company_id) for r in accounts.dormant_locations(feed).collect())
    assert got == [(11, 2), (12, None)]
    activity_ = spark.createDataFrame([(1, "2024-01"), (1, "2024-03"), (2, "2024-01"), (2, "2024-01"), (3, "2024-03"), (None, "2024-01"), (4, None)], "company_id int, month string")
    assert sorted(tuple(r) for r in accounts.account_retention(activity_).collect()) == [
        ("2024-01", "2024-01", 2, 2), ("2024-01", "2024-03", 1, 2), ("2024-03", "2024-03", 1, 1)
    ]


def test_sessions_over_midnight_are_put_in_order_day_by_day(spark):
    import re

    from tests.test_plans import formatted

    # One busy user from before one midnight to after the next, and a pause.
    start = utc("2024-01-01 23:00:00")
    times = [start + dt.timedelta(minutes=20 * n) for n in range(80)] + [start + dt.timedelta(minutes=20 * 79 + 31)]
    found = time_clock.user_sessions(events_frame(spark, [(1, 1, 7, at.strftime("%Y-%m-%d %H:%M:%S"), "a", "view", "ios") for at in times]))
    assert sorted(r.event_count for r in found.collect()) == [1, 80]
    assert re.search(r"windowspecdefinition\(user_id#\d+, day#\d+", formatted(found))


def test_unique_events_after_a_restart(spark, tmp_path):
    from workpulse.streaming import live_reports as live
    from workpulse.streaming.ingest import read_ingested

    source, sink, checkpoint = (str(tmp_path / name) for name in ("in", "out", "state"))
    rows = [(1, None, 7, "2024-01-01 10:00:00", "a", "view", "ios"), (1, 7, None, "2024-01-01 10:00:00", "a", "view", "ios"),
            (1, None, 7, None, "a", "view", "ios"), (1, None, 7, "1970-01-01 00:00:00", "A ", "view", None)]
    for again in (rows[:2] + rows[:1], rows, rows[1:]):
        events_frame(spark, again).coalesce(1).write.mode("append").parquet(source)
        live.live_unique_events(spark, source, sink, checkpoint, max_files_per_trigger=1)
    assert spark_rows(read_ingested(spark, sink)) == spark_rows(events_frame(spark, rows))


def test_only_damaged_files_are_rejected():
    from workpulse.streaming.ingest import is_damage

    assert is_damage(ValueError("Parquet magic bytes not found in footer")) and is_damage(OSError("Couldn't deserialize thrift: no more data"))
    assert not is_damage(OSError("AWS Error SLOW_DOWN during GetObject")) and not is_damage(FileNotFoundError("gone"))


def test_location_device_suite_reads_the_feed_once(spark, small_dir):
    from tests.test_plans import formatted

    plan = formatted(W.suite_location_device(spark, small_dir))
    assert "Scan parquet" in plan and "usage_events.parquet" not in plan
