"""Physical plans: filters reach the scan, scans read only needed columns,
top-n stays a per-partition heap, and the reports run without Python."""

from __future__ import annotations

import re

import pytest

from workpulse.operators import relational as rel
from workpulse.operators import reports as rep
from workpulse.operators import rules as R


def formatted(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode
    return df._jdf.queryExecution().explainString(mode.fromString("formatted"))


@pytest.fixture(scope="module")
def events(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/usage_events.parquet")


def read_schema(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_top_locations_pushes_filter_and_prunes(events):
    text = formatted(rep.top_locations(events, 20))
    assert "PushedFilters: [IsNotNull(location_id)]" in text
    assert read_schema(text) == ["location_id:int"]
    assert "TakeOrderedAndProject" in text


def test_first_week_reads_three_columns_and_keeps_predicate_in_aggregate(events):
    text = formatted(rep.first_week_activity(events))
    assert read_schema(text) == ["company_id:int,created_at:timestamp,product_area:string"]
    assert "PushedFilters" not in text and "Filter" not in text


def test_location_device_reads_two_columns(events):
    text = formatted(rep.events_by_location_device(events))
    assert read_schema(text) == ["location_id:int,device_os:string"]
    assert "partial_count" in text


@pytest.mark.parametrize("build", [
    lambda e: rep.top_locations(e, 20),
    rep.first_week_activity,
    rep.events_by_location_device,
    rel.derived_table,
    rel.compare_and,
])
def test_reports_run_without_python(events, build):
    text = formatted(build(events))
    assert "Python" not in text and "ArrowEval" not in text


def test_top_k_is_a_heap_not_a_global_sort(events):
    text = formatted(rel.top_k(events, 50))
    assert "TakeOrderedAndProject" in text
    assert "Exchange rangepartitioning" not in text


def test_scalar_rules_share_one_scan(events):
    rules = [R.row_count(1), R.not_null("location_id"), R.not_null("company_id"),
             R.between("user_id", 1, None)]
    text = formatted(R.evaluate_rules(events, "s", rules))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_decreasing_rule_has_no_unpartitioned_window_over_rows(events):
    rule = R.decreasing("created_at", [("received_at", False), ("created_at", False)])
    text = formatted(R.evaluate_rules(events, "s", [rule]))
    assert "rangepartitioning" in text
    # The only window runs over one summary row per partition: in the printed
    # tree (top-down) it sits above MapInPandas, which sits above the range exchange.
    tree = text.split("\n\n")[0]
    below = tree[tree.index("MapInPandas"):]
    assert tree.index("Window") < tree.index("MapInPandas")
    assert "Exchange" in below and "Sort" in below


def test_uniqueness_rules_share_one_scan_and_one_shuffle(events):
    rules = [R.unique("company_id"), R.unique("location_id"),
             R.compound_unique(["company_id", "user_id", "created_at", "event_action"])]
    text = formatted(R.evaluate_rules(events, "s", rules))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Expand" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 2  # keys, then one row
