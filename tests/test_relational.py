"""Relational building blocks and column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import EDGE_ROWS, assert_same, events_frame
from workpulse.functions import parse_int_text, parse_utc_text, utc_day_text
from workpulse.operators import relational as rel
from workpulse.operators.ranking import with_position
from workpulse.plans import warehouse as W
from workpulse.sources import events as src

ORACLES = {
    "project_alias": rel.PROJECT_ALIAS_SQL,
    "filter_not_null": rel.FILTER_NOT_NULL_SQL,
    "match_any_of": rel.MATCH_ANY_OF_SQL,
    "compare_and": rel.COMPARE_AND_SQL,
    "having": rel.HAVING_SQL,
    "derived_table": rel.DERIVED_TABLE_SQL,
    "count_by_key": rel.COUNT_BY_KEY_SQL,
    "count_by_keys": rel.COUNT_BY_KEYS_SQL,
    "conditional_count": rel.CONDITIONAL_COUNT_SQL,
    "sort_desc": rel.SORT_DESC_SQL,
    "top_k": rel.TOP_K_SQL,
    "if_else": rel.LABEL_PHONES_SQL,
    "format_day": rel.FORMAT_DAY_SQL,
    "cast_int": rel.CAST_INT_SQL,
    "sql_over_view": src.ACTIONS_OVER_VIEW_ORACLE_SQL,
    "scan_parquet": "SELECT * FROM usage_events",
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_operator_matches_duckdb(spark, mid_dir, duck_mid, name):
    assert_same(getattr(W, name)(spark, mid_dir), duck_mid, ORACLES[name])


@pytest.mark.parametrize("name", ["sort_desc", "top_k", "cast_int", "match_any_of", "if_else"])
def test_operator_matches_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(W, name)(spark, odd_dir), duck_odd, ORACLES[name])


def test_view_replaces_earlier_view(spark, mid_dir):
    spark.range(3).createOrReplaceTempView("T")
    result = W.sql_over_view(spark, mid_dir)
    assert "event_action" in result.columns
    total = result.agg(F.sum("n")).first()[0]
    assert total == spark.read.parquet(f"{mid_dir}/usage_events.parquet").count()


def test_derived_table_agrees_with_flag(spark, mid_dir):
    counts = W.derived_table(spark, mid_dir)
    flags = W.first_week_activity(spark, mid_dir)
    joined = counts.join(flags, counts.company_id.eqNullSafe(flags.company_id))
    assert joined.where((F.col("total_instances") > 0) != F.col("timesheets_active_first_week")).count() == 0


def test_position_spans_many_partitions(spark):
    # Many small range partitions: positions must still run 1..n without gaps.
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("v"), F.col("id").alias("k"))
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = with_position(df, [F.col("v").desc(), F.col("k").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_position = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in by_position] == list(range(1, 5001))
    keys = [(-r["v"], r["k"]) for r in by_position]
    assert keys == sorted(keys)


def test_top_k_zero_and_ties(spark):
    edge = events_frame(spark, EDGE_ROWS + [EDGE_ROWS[0]])
    assert rel.top_k(edge, 0).count() == 0
    assert rel.top_k(edge, 100).count() == len(EDGE_ROWS) + 1


def test_if_else_never_null(spark):
    edge = events_frame(spark, EDGE_ROWS)
    labels = {r["device_os"]: r["is_phone"] for r in rel.label_phones(edge).collect()}
    assert labels == {"ios": True, "android": True, "web": False, None: False}


def test_parse_int_text(spark):
    texts = ["42", " 42 ", "42.0", "42.", "+7", "-7", "007", "N/A", "", None, "4.5", "1e3",
             "2147483647", "2147483648", "-2147483648", "12 3", "\t9\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [42, 42, 42, 42, 7, -7, 7, None, None, None, None, None,
                   2147483647, None, -2147483648, None, 9]


def test_parse_utc_text(spark):
    texts = [
        "2023-07-01T05:48:27Z", "2023-07-01T05:48:27.123Z", "2023-07-01 05:48:27",
        "2023-07-01T13:23:10+02:00", "2023-07-01T02:22:29-04:00", "1688193578898",
        "N/A", "", "yesterday", "0000-00-00 00:00:00", "2023-02-30T00:00:00Z", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_micros(parse_utc_text("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def micros(s):
        return int(dt.datetime.fromisoformat(s).timestamp() * 1_000_000)

    assert got == [
        micros("2023-07-01T05:48:27+00:00"), micros("2023-07-01T05:48:27.123+00:00"),
        micros("2023-07-01T05:48:27+00:00"), micros("2023-07-01T11:23:10+00:00"),
        micros("2023-07-01T06:22:29+00:00"), 1688193578898000,
        None, None, None, None, None, None,
    ]


def test_day_text_in_other_zones(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 23, 30, tzinfo=dt.timezone.utc),),
         (dt.datetime(1970, 1, 1, 0, 0, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2037, 3, 1, 22, 45, tzinfo=dt.timezone.utc),), (None,)],
        "ts timestamp",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(utc_day_text("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["7", "1", "1", None]


def test_large_top_k_keeps_the_leading_rows(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet").where("received_at IS NOT NULL")
    got = [r.received_at for r in rel.top_k(events, 20_000).collect()]
    assert got == sorted((r.received_at for r in events.collect()), reverse=True)[:20_000]


@pytest.mark.parametrize("name", ["sort_desc", "top_k", "count_by_keys"])
def test_operators_do_not_depend_on_partitioning(spark, mid_dir, duck_mid, name):
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert_same(getattr(W, name)(spark, mid_dir), duck_mid, ORACLES[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
