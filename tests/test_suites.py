"""Stock suites, the suite store and stored suites applied to new data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same
from workpulse.operators import reports as rep
from workpulse.operators import rules as R
from workpulse.plans import suites as S
from workpulse.plans import warehouse as W
from workpulse.sources import suite_store as store

SUITE_ORACLES = {
    "suite_input": W.SUITE_INPUT_SQL,
    "suite_top_locations": W.SUITE_TOP_LOCATIONS_SQL,
    "suite_first_week": W.SUITE_FIRST_WEEK_SQL,
    "suite_location_device": W.SUITE_LOCATION_DEVICE_SQL,
    "validate_stored_suite": W.VALIDATE_STORED_SUITE_SQL,
    "validate_stored_result_suites": W.VALIDATE_STORED_RESULT_SUITES_SQL,
    "legacy_input_validation": W.LEGACY_INPUT_VALIDATION_SQL,
    "load_stored_suites": store.LOAD_STORED_SUITES_SQL,
    "suite_store": store.LOAD_STORED_SUITES_SQL,
}


@pytest.mark.parametrize("name", sorted(SUITE_ORACLES))
def test_suite_results_match_duckdb(spark, mid_dir, duck_mid, name):
    assert_same(getattr(W, name)(spark, mid_dir), duck_mid, SUITE_ORACLES[name])


def test_stock_suites_pass_on_the_feed(spark, mid_dir):
    for name in ("suite_input", "suite_top_locations", "suite_first_week", "suite_location_device"):
        rows = getattr(W, name)(spark, mid_dir).collect()
        assert rows and all(r["success"] for r in rows), name


def test_stock_suites_fail_on_spoiled_reports(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    top = rep.top_locations(events, 20)
    # A repeated row, a NULL location and a rising count at the end of the ranking.
    spoiled = top.unionByName(top.limit(1)).unionByName(
        top.sparkSession.createDataFrame([(None, 10**9)], "location_id int, total_count bigint")
    )
    stored = rep.with_rank_position(spoiled.coalesce(1))
    failed = {r["rule_no"] for r in
              R.failed_rules(R.evaluate_rules(stored, "top_locations", S.top_locations_suite(20))).collect()}
    assert failed == {4, 5, 6, 7}
    # Counts as int instead of bigint, and a zero count.
    counts = rep.events_by_location_device(events)
    bad = counts.withColumn("total_events", F.when(F.col("location_id") == F.lit(-1), 0)
                            .otherwise(F.col("total_events")).cast("int"))
    bad = bad.unionByName(spark.createDataFrame([(-5, "x", 0)], "location_id int, device_os string, total_events int"))
    failed = {r["rule_no"] for r in R.failed_rules(
        R.evaluate_rules(bad, "events_by_location_device", S.location_device_suite())).collect()}
    assert failed == {5, 6}
    renamed = events.withColumnRenamed("company_id", "account_id").withColumn(
        "user_id", F.col("user_id").cast("bigint"))
    failed = {r["rule_no"] for r in R.failed_rules(
        R.evaluate_rules(renamed, "input", S.input_suite())).collect()}
    assert failed == {1, 3}


def test_decreasing_rule_catches_a_wrong_rank_order(spark):
    report = spark.createDataFrame([(1, 5), (2, 9), (3, 1)], "location_id int, total_count bigint")
    rows = R.evaluate_rules(report, "t", [R.decreasing("TOTAL_COUNT", [("LOCATION_ID", True)])]).collect()
    assert rows[0]["unexpected_count"] == 1


def test_load_stored_suites_expected_shape(spark, mid_dir):
    suites = spark.read.parquet(f"{mid_dir}/rule_suites.parquet")
    rules, quarantine = store.load_stored_suites(suites)
    per_suite = {r["suite"]: r["count"] for r in rules.groupBy("suite").count().collect()}
    assert sum(per_suite.values()) == 42 and len(per_suite) == 6
    assert {r["suite_name"] for r in quarantine.collect()} == {"first_week_activity", "scratch"}
    bounds = {(r["suite"], r["rule_no"]): (r["min_value"], r["max_value"], r["strict_min"])
              for r in rules.where(F.col("expectation_type").contains("between")).collect()}
    assert bounds[("events_by_location_device", 6)] == ("1", None, False)
    assert bounds[("events_quality", 5)] == ("2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z", False)


def test_saved_suites_round_trip(spark, mid_dir, tmp_path):
    path = str(tmp_path / "suites")
    stock = S.stock_suites(20)
    store.save_suites(spark, path, stock, saved_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    # A later save of one suite replaces it for every reader.
    store.save_suites(spark, path, {"top_locations": S.top_locations_suite(25)},
                      saved_at=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    loaded = store.stored_rules(spark.read.parquet(path), list(stock))
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    for name in ("input", "first_week_activity", "events_by_location_device"):
        target = {"input": events,
                  "first_week_activity": rep.first_week_activity(events),
                  "events_by_location_device": rep.events_by_location_device(events)}[name]
        assert [tuple(r) for r in R.evaluate_rules(target, name, stock[name]).orderBy("rule_no").collect()] == \
            [tuple(r) for r in R.evaluate_rules(target, name, loaded[name]).orderBy("rule_no").collect()]
    assert [r.row_count for r in loaded["top_locations"] if r.kind == R.ROW_COUNT] == [25]


def test_top_locations_suite_catches_a_report_stored_out_of_order(spark, mid_dir, tmp_path):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    ranked = rep.top_locations(events, 20)
    good = R.evaluate_rules(rep.with_rank_position(ranked), "t", S.top_locations_suite(20))
    assert all(r["success"] for r in good.collect())
    # The same rows stored smallest first: only the order rule fails.
    path = str(tmp_path / "reversed")
    ranked.orderBy(F.col("total_count").asc(), F.col("location_id").desc()).coalesce(1) \
        .write.parquet(path)
    stored = rep.with_rank_position(spark.read.parquet(path))
    failed = [r["rule_no"] for r in
              R.failed_rules(R.evaluate_rules(stored, "t", S.top_locations_suite(20))).collect()]
    assert failed == [7]


def _python_drift(rows):
    import json

    def rules(body):
        try:
            doc = json.loads(body)
        except ValueError:
            return None
        if not isinstance(doc, dict) or not isinstance(doc.get("expectations"), list):
            return None
        out = []
        for e in doc["expectations"]:
            k = e.get("kwargs", {})
            cols = [k["column"]] if k.get("column") is not None else k.get("column_list")
            text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
            out.append((e.get("expectation_type"), cols, k.get("type_"), k.get("value"),
                        text(k.get("min_value")), text(k.get("max_value")),
                        bool(k.get("strict_min", False)), bool(k.get("strict_max", False))))
        return out

    by_suite = {}
    for name, saved_at, body in rows:
        parsed = rules(body)
        if parsed is not None:
            by_suite.setdefault(name, []).append((saved_at, parsed))
    changes = set()
    for name, versions in by_suite.items():
        if len(versions) < 2:
            continue
        versions.sort(key=lambda v: v[0], reverse=True)
        current, previous = (list(enumerate(v[1], 1)) for v in versions[:2])
        for no, rule in list(current):
            twin = next((p for p in previous if p[1] == rule), None)
            if twin:
                current.remove((no, rule))
                previous.remove(twin)
        for no, rule in current:
            edited = next((p for p in previous if p[1][:2] == rule[:2]), None)
            if edited:
                previous.remove(edited)
            changes.add((name, no, "changed" if edited else "added"))
        changes |= {(name, no, "removed") for no, _ in previous}
    return changes


def test_suite_drift_matches_brute_force(spark, mid_dir):
    suites = spark.read.parquet(f"{mid_dir}/rule_suites.parquet")
    got = {(r["suite"], r["rule_no"], r["change"]) for r in W.suite_drift(spark, mid_dir).collect()}
    expected = _python_drift([(r[0], r[1], r[2]) for r in suites.collect()])
    assert got == expected
    assert got == {("events_input", 8, "added"), ("top_locations", 4, "changed"),
                   ("events_by_location_device", 6, "changed")}


def test_suite_drift_skips_unreadable_saves(spark, tmp_path):
    path = str(tmp_path / "suites")
    first = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    store.save_suites(spark, path, {"s": [R.unique("a"), R.not_null("b")]}, saved_at=first)
    store.save_suites(spark, path, {"s": [R.unique("a")]}, saved_at=first + dt.timedelta(days=1))
    # A made-up broken save, newer than both readable ones.
    spark.createDataFrame([("s", first + dt.timedelta(days=2), "{\"expectations\": [")],
                          store.STORE_SCHEMA).write.mode("append").parquet(path)
    rows = [tuple(r) for r in store.suite_drift(spark.read.parquet(path)).collect()]
    assert [(r[0], r[1], r[2]) for r in rows] == [("s", 2, "removed")]
    assert rows[0][4] is None and "expect_column_values_to_not_be_null" in rows[0][3]
