"""Conforming the legacy export."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import assert_same
from workpulse.operators import rules as R
from workpulse.plans import suites as S
from workpulse.plans import warehouse as W
from workpulse.plans.legacy import LEGACY_CONFORM_SQL, conform_legacy, quarantined_legacy


def test_conform_matches_duckdb(spark, mid_dir, duck_mid):
    assert_same(W.legacy_conform_job(spark, mid_dir), duck_mid, LEGACY_CONFORM_SQL)


def test_conform_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same(W.legacy_conform_job(spark, odd_dir), duck_odd, LEGACY_CONFORM_SQL)


def test_conform_laws(spark, mid_dir):
    legacy = spark.read.parquet(f"{mid_dir}/legacy_events.parquet")
    conformed, quarantine = conform_legacy(legacy), quarantined_legacy(legacy)
    assert conformed.count() + quarantine.count() == legacy.count()
    results = R.evaluate_rules(conformed, "input", S.input_suite()).collect()
    assert all(r["success"] for r in results)
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons == {"unreadable CREATED_AT"}
    kept_text = quarantine.where(F.col("CREATED_AT").isin("N/A", "", "yesterday", "0000-00-00 00:00:00"))
    assert kept_text.count() == quarantine.count()


def test_conform_handcrafted_rows(spark):
    # Made-up export rows covering each accepted time form and the rejected ones.
    rows = [
        (1, " 12 ", 5, "2023-07-01T05:48:27Z", "a", "view", "ios", "exp-2023-07-a"),
        (1, "12.0", 5, "2023-07-01 05:48:27", "a", "view", "ios", "exp-2023-07-a"),
        (1, "N/A", 5, "2023-07-01T07:48:27+02:00", "a", "view", "ios", "exp-2023-07-a"),
        (1, None, 5, "1688190507000", "a", "view", "ios", "exp-2023-07-a"),
        (1, "", 5, None, "a", "view", "ios", "exp-2023-07-a"),
        (1, "3", 5, "yesterday", "a", "view", "ios", "exp-2023-07-b"),
        (3000000000, "3", 5, "2023-07-01T05:48:27Z", "a", "view", "ios", "exp-2023-07-b"),
    ]
    legacy = spark.createDataFrame(
        rows, "COMPANY_ID bigint, LOCATION_ID string, USER_ID bigint, CREATED_AT string, "
              "PRODUCT_AREA string, EVENT_ACTION string, DEVICE_OS string, EXPORT_BATCH string")
    conformed = conform_legacy(legacy).select(
        "location_id", F.unix_micros("created_at").alias("us")).collect()
    assert [tuple(r) for r in conformed] == [
        (12, 1688190507000000), (12, 1688190507000000), (None, 1688190507000000),
        (None, 1688190507000000), (None, None),
    ]
    reasons = sorted(r["reason"] for r in quarantined_legacy(legacy).collect())
    assert reasons == ["COMPANY_ID outside the int range", "unreadable CREATED_AT"]


HISTORY = {
    "history_events_by_location_device": W.HISTORY_EVENTS_BY_LOCATION_DEVICE_SQL,
    "history_first_week_activity": W.HISTORY_FIRST_WEEK_ACTIVITY_SQL,
    "history_top_locations": W.HISTORY_TOP_LOCATIONS_SQL,
}


def test_history_reports_match_duckdb(spark, mid_dir, duck_mid):
    for name, sql in HISTORY.items():
        assert_same(getattr(W, name)(spark, mid_dir), duck_mid, sql)


def test_history_keeps_current_flags(spark, mid_dir):
    current = W.first_week_activity(spark, mid_dir).where("timesheets_active_first_week")
    history = W.history_first_week_activity(spark, mid_dir).where("timesheets_active_first_week")
    assert current.join(history, current.company_id.eqNullSafe(history.company_id), "left_anti").count() == 0
