"""Saved suites on any table, lossless suite documents, drafted suites and the event history."""

from __future__ import annotations

import datetime as dt

from workpulse.operators import rules as R
from workpulse.plans import documents, history
from workpulse.plans import saved_suites as saved
from workpulse.plans import suites as S
from workpulse.schema import EVENT_SCHEMA
from workpulse.sources import suite_store as store

FIRST = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_suites_survive_saving_and_loading(spark, tmp_path):
    # A made-up suite with every kind of argument.
    body = (
        '{"expectations": [{"expectation_type": "expect_column_values_to_be_between", "meta": {"why": "limits"},'
        ' "kwargs": {"column": "a", "min_value": 1.50, "max_value": 1e3, "strict_max": true, "mostly": 0.90}},'
        ' {"expectation_type": "expect_column_values_to_match_regex", "kwargs": {"column": "b", "regex": "^x\\\\d+$"}}]}'
    )
    path = str(tmp_path / "suites")
    spark.createDataFrame([("s", FIRST, body)], store.STORE_SCHEMA).write.parquet(path)
    first = store.stored_rules(spark.read.parquet(path), ["s"])["s"]
    rows = store.load_stored_suites(spark.read.parquet(path))[0].orderBy("rule_no").collect()
    assert [(r["min_value"], r["max_value"], r["strict_max"]) for r in rows] == [("1.50", "1e3", True), (None, None, False)]
    rules = [*first, R.decreasing("n", [("rank", True)]), R.between("c", 1, None)]
    for day in (1, 2):
        store.save_suites(spark, path, {"s": rules}, saved_at=FIRST + dt.timedelta(days=day))
        loaded = store.stored_rules(spark.read.parquet(path), ["s"])["s"]
        assert S.suite_document("s", loaded) == S.suite_document("s", rules)
        rules = loaded
    assert rules[2].order_by == (("rank", True),) and dict(rules[1].other_arguments) == {"regex": '"^x\\\\d+$"'}


def test_only_complete_documents_are_read():
    assert documents.parse_suite('{"expectations": []}') == (None, [])
    for broken in (None, "", "{", '{"expectations": []} x', '{"expectations": [NaN]}'):
        assert documents.parse_suite(broken)[0] == "body is not a complete JSON document"
    for other in ("3", "[]", "{}", '{"expectations": {}}'):
        assert documents.parse_suite(other)[0] == "body has no expectations list"
    assert documents.parse_suite('{"expectations": [null, {"kwargs": 3}]}')[1][0]["columns"] is None


def test_drift_does_not_depend_on_positions(spark, tmp_path):
    path = str(tmp_path / "suites")
    old = [R.unique("a"), R.between("n", 1, 5), R.not_null("b"), R.not_null("b")]
    new = [R.column_exists("z"), R.not_null("b"), R.unique("a"), R.between("n", 1, 6)]
    store.save_suites(spark, path, {"s": old}, saved_at=FIRST)
    store.save_suites(spark, path, {"s": new}, saved_at=FIRST + dt.timedelta(days=1))
    found = {(r["rule_no"], r["change"]) for r in store.suite_drift(spark.read.parquet(path)).collect()}
    assert found == {(1, "added"), (4, "changed"), (4, "removed")}


def test_saved_suites_on_named_datasets(spark, mid_dir):
    rows = saved.apply_saved_suites(spark, mid_dir).collect()
    per_pair = {}
    for r in rows:
        per_pair.setdefault((r["suite"], r["dataset"]), []).append(r["rule_no"])
    assert set(per_pair) == set(saved.HISTORY_PAIRS)
    assert all(sorted(n) == list(range(1, len(n) + 1)) for pair, n in per_pair.items() if pair[0] != "first_week_activity")
    (unread,) = [r for r in rows if r["suite"] == "first_week_activity"]
    assert (unread["rule_no"], unread["success"], unread["observed"]) == (0, False, "no readable suite")
    order = [r for r in rows if r["rule"] == "decreasing"]
    assert order and all(r["success"] for r in order)
    stored = saved.apply_saved_suites(spark, mid_dir, [("events_input", "usage_events"), ("missing", "usage_events")]).collect()
    assert sum(r["success"] for r in stored) == len(stored) - 1 == 8


def test_drafted_suite_holds_for_its_table(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = saved.draft_suite_job(spark, folder).collect()
        assert {r["suite"] for r in rows} == {"usage_events_draft"}
        events = spark.read.parquet(f"{folder}/usage_events.parquet")
        rules = saved.draft_rules(events)
        assert len(rules) == len(rows) and all(r["success"] for r in R.evaluate_rules(events, "d", rules).collect())
    # A made-up table without values has no ranges.
    empty = saved.draft_rules(spark.createDataFrame([], "a int, t timestamp"))
    assert [r.kind for r in empty] == [R.COLUMN_EXISTS, R.COLUMN_TYPE, R.NOT_NULL, R.UNIQUE] * 2


def test_only_columns_without_early_repeats_are_counted_whole(spark, monkeypatch):
    asked, evaluate = [], R.evaluate_rules
    monkeypatch.setattr(saved, "FIRST_ROWS", 3)
    monkeypatch.setattr(R, "evaluate_rules", lambda table, suite, rules: asked.append((table, rules)) or evaluate(table, suite, rules))
    table = spark.createDataFrame([(i, 1, min(i, 8)) for i in range(10)], "a int, b int, c int").coalesce(1)
    drafted = saved.draft_rules(table)
    assert [r.target for r in drafted if r.kind == R.UNIQUE] == ["a"]
    assert [r.target for part, rules in asked for r in rules if part is table and r.kind == R.UNIQUE] == ["a", "c"]


def test_event_history_has_each_event_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        for _ in range(2):
            got = history.event_history_job(spark, folder)
        events = spark.read.parquet(f"{folder}/usage_events.parquet").select(*EVENT_SCHEMA.names)
        legacy = history.conform_legacy(spark.read.parquet(f"{folder}/legacy_events.parquet")).drop("export_batch")
        assert got.count() == events.distinct().count() + legacy.distinct().count()
        assert got.select(*EVENT_SCHEMA.names).where("received_at IS NOT NULL").exceptAll(events.distinct()).isEmpty()
        assert got.where("event_month IS DISTINCT FROM CAST(date_trunc('MONTH', created_at) AS DATE)").isEmpty()
