"""The stock reports: edge rows, agreement with DuckDB, and laws between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import EDGE_ROWS, assert_same, events_frame, spark_rows
from workpulse.operators import reports as rep
from workpulse.plans import warehouse as W


@pytest.fixture(scope="module")
def edge(spark):
    return events_frame(spark, EDGE_ROWS)


def test_top_locations_edge_rows(edge):
    # NULL is the largest group and is dropped; 20 wins its tie with 30 by the smaller id.
    assert [tuple(r) for r in rep.top_locations(edge, 2).collect()] == [(10, 3), (20, 2)]


def test_top_locations_limits(edge):
    assert rep.top_locations(edge, 0).count() == 0
    assert rep.top_locations(edge, 100).count() == 3
    with pytest.raises(ValueError):
        rep.top_locations(edge, -1)
    with pytest.raises(ValueError):
        rep.top_locations(edge, "20")


def test_first_week_activity_edge_rows(edge):
    got = dict((r[0], r[1]) for r in rep.first_week_activity(edge).collect())
    assert got == {1: True, 3: True, None: True, 2: False, 4: False, 5: False, 6: False, 7: False}


def test_first_week_activity_ignores_session_time_zone(spark, edge):
    before = spark_rows(rep.first_week_activity(edge))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = spark_rows(rep.first_week_activity(edge))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_events_by_location_device_edge_rows(edge):
    got = spark_rows(rep.events_by_location_device(edge))
    expected = sorted(
        [(10, "ios", 2), (10, "android", 1), (20, "web", 1), (20, None, 1), (30, "ios", 2),
         (None, "web", 2), (None, None, 2)],
        key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r),
    )
    assert got == expected


def test_first_week_by_month_edge_rows(edge):
    got = {(r[0], str(r[1])): r[2] for r in rep.first_week_activity_by_month(edge).collect()}
    assert got[(1, "2024-01-01")] is True
    assert got[(3, "2024-01-01")] is False and got[(3, "2024-03-01")] is True
    assert all(company != 5 for company, _ in got)  # the NULL time is dropped


@pytest.mark.parametrize("name", ["top_locations", "first_week_activity", "events_by_location_device",
                                  "first_week_activity_by_month"])
def test_reports_match_duckdb(spark, mid_dir, duck_mid, name):
    sql = {
        "top_locations": rep.TOP_LOCATIONS_SQL,
        "first_week_activity": rep.FIRST_WEEK_ACTIVITY_SQL,
        "events_by_location_device": rep.EVENTS_BY_LOCATION_DEVICE_SQL,
        "first_week_activity_by_month": rep.FIRST_WEEK_ACTIVITY_BY_MONTH_SQL,
    }[name]
    assert_same(getattr(W, name)(spark, mid_dir), duck_mid, sql)


@pytest.mark.parametrize("name", ["top_locations", "first_week_activity", "events_by_location_device"])
def test_reports_match_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name):
    sql = {
        "top_locations": rep.TOP_LOCATIONS_SQL,
        "first_week_activity": rep.FIRST_WEEK_ACTIVITY_SQL,
        "events_by_location_device": rep.EVENTS_BY_LOCATION_DEVICE_SQL,
    }[name]
    assert_same(getattr(W, name)(spark, odd_dir), duck_odd, sql)


def test_report_laws(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    counts = rep.events_by_location_device(events)
    assert counts.agg(F.sum("total_events")).first()[0] == events.count()
    assert counts.where(F.col("total_events") < 1).count() == 0
    assert spark_rows(rep.top_locations_from_counts(counts, 20)) == spark_rows(
        rep.top_locations(events, 20)
    )
    flags = rep.first_week_activity(events)
    assert flags.count() == events.select("company_id").distinct().count()
    assert flags.where(F.col("timesheets_active_first_week").isNull()).count() == 0


def test_top_locations_cut_is_consistent(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    top = rep.top_locations(events, 20).collect()
    smallest_kept = min(r["total_count"] for r in top)
    kept = {r["location_id"] for r in top}
    left_out = (
        events.where(F.col("location_id").isNotNull())
        .groupBy("location_id").count()
        .where(~F.col("location_id").isin(list(kept)))
        .agg(F.max("count")).first()[0]
    )
    assert left_out <= smallest_kept


def test_reports_do_not_change_after_repartition(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    shuffled = events.repartition(13)
    for report in (rep.events_by_location_device, rep.first_week_activity):
        assert spark_rows(report(events)) == spark_rows(report(shuffled))
    assert spark_rows(rep.top_locations(events)) == spark_rows(rep.top_locations(shuffled))


def test_feed_health_reports_match_duckdb(spark, mid_dir, duck_mid):
    from workpulse.operators import feed_health as health

    assert_same(W.late_arrivals_by_day(spark, mid_dir), duck_mid, health.LATE_ARRIVALS_BY_DAY_SQL)
    assert_same(W.duplicate_events_by_day(spark, mid_dir), duck_mid, health.DUPLICATE_EVENTS_BY_DAY_SQL)


def test_feed_health_on_edge_rows(spark, edge):
    from workpulse.operators import feed_health as health

    doubled = edge.unionByName(edge.limit(2))
    totals = health.duplicate_events_by_day(doubled).agg(
        F.sum("rows"), F.sum("distinct_rows"), F.sum("repeated_rows")).first()
    assert tuple(totals) == (13, 11, 2)
    late = health.late_arrivals_by_day(edge, lag_hours=0).agg(
        F.sum("events"), F.sum("late_events"), F.sum("future_events"), F.sum("untimed_events")).first()
    # Every timed edge row arrives one minute after it happened.
    assert tuple(late) == (11, 10, 0, 1)


def test_command_line_lists_every_job():
    from workpulse.__main__ import jobs

    names = set(jobs())
    assert {"top_locations", "report_job", "validate_suite", "check_decreasing",
            "legacy_conform_job", "events_by_location_device_stream"} <= names
    assert not any(n.startswith("_") for n in names)


def test_feed_health_reports_match_duckdb_on_odd_rows(spark, odd_dir, duck_odd):
    from workpulse.operators import feed_health as health

    assert_same(W.late_arrivals_by_day(spark, odd_dir), duck_odd, health.LATE_ARRIVALS_BY_DAY_SQL)
    assert_same(W.duplicate_events_by_day(spark, odd_dir), duck_odd, health.DUPLICATE_EVENTS_BY_DAY_SQL)


def test_large_cut_keeps_the_leading_rows(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet").where("location_id IS NOT NULL")
    counts = [tuple(r) for r in events.groupBy("location_id").count().collect()]
    got = [tuple(r) for r in rep.top_locations(events, 300).collect()]
    assert got == sorted(counts, key=lambda r: (-r[1], r[0]))[:300]


@pytest.mark.parametrize("name", ["first_week_activity", "first_week_activity_by_month", "derived_table",
                                  "compare_and", "late_arrivals_by_day", "history_first_week_activity"])
def test_date_dependent_jobs_ignore_the_session_time_zone(spark, mid_dir, duck_mid, name):
    from workpulse.operators import feed_health as health
    from workpulse.operators import relational as rel

    sql = {
        "first_week_activity": rep.FIRST_WEEK_ACTIVITY_SQL,
        "first_week_activity_by_month": rep.FIRST_WEEK_ACTIVITY_BY_MONTH_SQL,
        "derived_table": rel.DERIVED_TABLE_SQL,
        "compare_and": rel.COMPARE_AND_SQL,
        "late_arrivals_by_day": health.LATE_ARRIVALS_BY_DAY_SQL,
        "history_first_week_activity": W.HISTORY_FIRST_WEEK_ACTIVITY_SQL,
    }[name]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        result = getattr(W, name)(spark, mid_dir)
        assert_same(result, duck_mid, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_product_area_spellings_match_duckdb(spark, mid_dir, duck_mid, odd_dir, duck_odd):
    from workpulse.operators import feed_health as health

    assert_same(W.product_area_spellings(spark, mid_dir), duck_mid, health.PRODUCT_AREA_SPELLINGS_SQL)
    assert_same(W.product_area_spellings(spark, odd_dir), duck_odd, health.PRODUCT_AREA_SPELLINGS_SQL)


def test_product_area_spellings_group_variants(spark):
    from workpulse.operators import feed_health as health

    # Made-up spellings: composed and decomposed accents, a no-break space,
    # case and blank variants, an empty area and a NULL one.
    areas = ["Planificación", "Planificación", "Planificación", "Time Clock",
             "Time Clock", "time  clock", " Timesheets", "Timesheets", "Timesheets", "", None]
    df = spark.createDataFrame([(a,) for a in areas], "product_area string")
    rows = {r["product_area"]: (r["area"], r["events"], r["area_events"], r["spellings"])
            for r in health.product_area_spellings(df).collect()}
    assert rows["Planificación"] == ("Planificación", 1, 3, 2)
    assert rows["time  clock"] == ("Time Clock", 1, 3, 3)
    assert rows[" Timesheets"] == ("Timesheets", 1, 3, 2)
    assert rows[""] == ("", 1, 1, 1) and rows[None] == (None, 1, 1, 1)


def test_foreign_location_events(spark, mid_dir, duck_mid, edge):
    from workpulse.operators import feed_health as health

    assert_same(W.foreign_location_events(spark, mid_dir), duck_mid, health.FOREIGN_LOCATION_EVENTS_SQL)
    # Location 10 holds two events of company 1 and one of company 2; location 30
    # is tied between companies 4 and 5, so the smaller id owns it.
    rows = sorted(tuple(r) for r in health.foreign_location_events(edge).collect())
    assert rows == [(10, 1, 2, 1, 3), (30, 4, 5, 1, 2)]


def test_active_accounts_by_month(spark, mid_dir, duck_mid, edge):
    from workpulse.operators import feed_health as health

    assert_same(W.active_accounts_by_month(spark, mid_dir), duck_mid, health.ACTIVE_ACCOUNTS_BY_MONTH_SQL)
    rows = {(str(r["month"]), r["product_area"]): (r["accounts"], r["users"], r["events"])
            for r in health.active_accounts_by_month(edge).collect()}
    # January "Timesheets": companies 1, 2 and 7 with users 100, 200 and 800. The
    # lower-case spelling has only the NULL company (user 700), not counted as an account.
    assert rows[("2024-01-01", "Timesheets")] == (3, 3, 3)
    assert rows[("2024-01-01", "timesheets")] == (0, 1, 1)


def test_command_line_writes_a_result(spark, small_dir, tmp_path):
    from workpulse.__main__ import main

    out = str(tmp_path / "top")
    main(["top_locations", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["location_id", "total_count"] and written.count() == 20


def test_account_and_session_reports_match_duckdb(spark, mid_dir, duck_mid, odd_dir, duck_odd):
    from workpulse.operators import accounts, time_clock

    for folder, duck in ((mid_dir, duck_mid), (odd_dir, duck_odd)):
        assert_same(W.dormant_locations(spark, folder), duck, accounts.DORMANT_LOCATIONS_SQL)
        assert_same(W.account_retention(spark, folder), duck, W.ACCOUNT_RETENTION_SQL)
        assert_same(W.user_sessions(spark, folder), duck, time_clock.USER_SESSIONS_SQL)
