"""Data-quality rules: hand-computed results, passing and failing cases, scale paths."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support import EDGE_ROWS, assert_same, events_frame
from workpulse.operators import rules as R
from workpulse.plans import feed_checks as chk
from workpulse.schema import RESULT_COLUMNS


@pytest.fixture(scope="module")
def edge(spark):
    df = events_frame(spark, EDGE_ROWS)
    numbered = spark.createDataFrame(
        [(i + 1,) + tuple(r) for i, r in enumerate(df.collect())],
        "row_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields),
    )
    return numbered


def result(df, rule):
    rows = R.evaluate_one(df, rule).collect()
    assert len(rows) == 1
    r = rows[0]
    return r["success"], r["element_count"], r["unexpected_count"], r["observed"]


def test_edge_table(edge):
    assert result(edge, R.column_exists("region")) == (False, None, None, None)
    assert result(edge, R.column_type("company_id", "LongType")) == (False, None, None, "IntegerType")
    assert result(edge, R.row_count(11)) == (True, 11, None, "11")
    assert result(edge, R.unique("company_id")) == (False, 10, 6, None)
    assert result(edge, R.not_null("location_id")) == (False, 11, 4, None)
    assert result(edge, R.decreasing("location_id", [("row_no", True)])) == (False, 7, 2, None)
    assert result(edge, R.compound_unique(["location_id", "device_os"])) == (False, 9, 6, None)
    assert result(edge, R.between("location_id", 10, None, strict_min=True)) == (False, 7, 3, None)
    assert result(edge, R.between("location_id", 10, None)) == (True, 7, 0, None)


def test_every_rule_has_a_passing_case(spark):
    good = spark.createDataFrame([(3, 30.0), (2, 20.0), (1, 10.0)], "k int, v double")
    order = [("k", False)]
    rules = [
        R.column_exists("K"), R.column_type("v", "DoubleType"), R.row_count(3), R.unique("k"),
        R.not_null("v"), R.decreasing("v", order), R.compound_unique(["k", "v"]),
        R.between("v", 10, 30), R.between("v", 0, None, strict_min=True),
    ]
    rows = R.evaluate_rules(good, "good", rules).collect()
    assert len(rows) == len(rules)
    assert all(r["success"] for r in rows), [tuple(r) for r in rows if not r["success"]]


def test_every_rule_has_a_failing_case(spark):
    bad = spark.createDataFrame([(1, 10.0), (1, float("nan")), (2, 30.0), (None, None)],
                                "k int, v double")
    rules = [
        R.column_exists("missing"), R.column_type("v", "FloatType"), R.row_count(3),
        R.unique("k"), R.not_null("v"), R.decreasing("k", [("v", True)]),
        R.compound_unique(["k"]), R.between("v", 10, 20), R.between("v", 10, None, strict_min=True),
        R.Rule("regex_match", ("v",)),
    ]
    rows = R.evaluate_rules(bad, "bad", rules).collect()
    assert len(rows) == len(rules)
    assert not any(r["success"] for r in rows), [tuple(r) for r in rows if r["success"]]
    by_no = {r["rule_no"]: r for r in rows}
    assert by_no[10]["observed"] == "unsupported"
    assert by_no[8]["unexpected_count"] == 2  # 30 is above the bound and NaN is outside


def test_missing_columns_give_failed_rows_not_errors(edge):
    rules = [R.unique("nope"), R.not_null("nope"), R.between("nope", 1, 2),
             R.decreasing("nope", [("row_no", True)]), R.compound_unique(["company_id", "nope"]),
             R.decreasing("company_id", [("nope", True)])]
    rows = R.evaluate_rules(edge, "s", rules).collect()
    assert [r["success"] for r in rows] == [False] * len(rules)
    assert all(r["element_count"] is None for r in rows)


def test_empty_table_passes_data_rules(spark):
    empty = spark.createDataFrame([], "k int, v double")
    rules = [R.unique("k"), R.not_null("k"), R.between("v", 0, 1), R.decreasing("v", [("k", True)]),
             R.compound_unique(["k", "v"])]
    rows = R.evaluate_rules(empty, "s", rules).collect()
    assert all(r["success"] and r["unexpected_count"] == 0 for r in rows)
    assert all(r["element_count"] == 0 for r in rows)


def test_decreasing_matches_brute_force_across_partitions(spark):
    n = 20000
    df = spark.range(n).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(
            (F.lit(n) - F.col("id")) + (F.col("id") % 7) * 3
        ).alias("v"),
    )
    values = [r["v"] for r in df.orderBy("pos").collect() if r["v"] is not None]
    rises = sum(1 for a, b in zip(values, values[1:]) if b > a)
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = result(df, R.decreasing("v", [("pos", True)]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == (rises == 0, len(values), rises, None)


def test_timestamp_bound_given_as_text(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    rule = R.between("CREATED_AT", "2024-01-01T00:00:00Z", "2024-07-01T00:00:00Z")
    success, element, outside, _ = result(events, rule)
    low = F.lit("2024-01-01 00:00:00+00:00").cast("timestamp")
    high = F.lit("2024-07-01 00:00:00+00:00").cast("timestamp")
    expected = events.where((F.col("created_at") < low) | (F.col("created_at") > high)).count()
    assert (success, outside) == (expected == 0, expected)
    assert element == events.where(F.col("created_at").isNotNull()).count()


CHECKS = {
    "check_column_exists": chk.CHECK_COLUMN_EXISTS_SQL,
    "check_column_type": chk.CHECK_COLUMN_TYPE_SQL,
    "check_row_count": chk.CHECK_ROW_COUNT_SQL,
    "check_unique": chk.CHECK_UNIQUE_SQL,
    "check_not_null": chk.CHECK_NOT_NULL_SQL,
    "check_decreasing": chk.CHECK_DECREASING_SQL,
    "check_compound_unique": chk.CHECK_COMPOUND_UNIQUE_SQL,
    "check_between": chk.CHECK_BETWEEN_SQL,
    "validate_suite": chk.VALIDATE_SUITE_SQL,
}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_feed_checks_match_duckdb(spark, mid_dir, duck_mid, name):
    df = getattr(chk, name)(spark, mid_dir)
    assert tuple(df.columns) == RESULT_COLUMNS
    assert_same(df, duck_mid, CHECKS[name])


@pytest.mark.parametrize("name", ["check_unique", "check_decreasing", "check_compound_unique",
                                  "validate_suite"])
def test_feed_checks_match_duckdb_on_odd_rows(spark, odd_dir, duck_odd, name):
    assert_same(getattr(chk, name)(spark, odd_dir), duck_odd, CHECKS[name])


def test_validate_suite_expected_outcomes(spark, mid_dir):
    rows = sorted(chk.validate_suite(spark, mid_dir).collect(), key=lambda r: r["rule_no"])
    assert [r["success"] for r in rows] == [True, True, True, True, False, False]
    failed = R.failed_rules(chk.validate_suite(spark, mid_dir)).count()
    assert failed == 2


def test_distinct_estimates_within_two_percent(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    rows = {r["column"]: r for r in chk.check_unique_approx(spark, mid_dir).collect()}
    for column in ("company_id", "location_id", "user_id"):
        exact = events.where(F.col(column).isNotNull()).select(column).distinct().count()
        r = rows[column]
        assert r["element_count"] == events.where(F.col(column).isNotNull()).count()
        assert math.fabs(r["distinct_estimate"] - exact) <= 0.02 * exact
        assert r["likely_unique"] == (r["distinct_estimate"] == r["element_count"])


def test_distinct_estimates_spot_a_unique_column(spark):
    df = spark.range(5000).select(F.col("id").cast("int").alias("k"), (F.col("id") % 3).alias("m"))
    from workpulse.operators.sketches import distinct_estimates

    rows = {r["column"]: r for r in distinct_estimates(df, ["k", "m"]).collect()}
    assert rows["m"]["likely_unique"] is False
    assert abs(rows["k"]["distinct_estimate"] - 5000) <= 100


def test_uniqueness_rules_evaluated_together_agree_with_single_rules(spark, edge):
    rules = [R.unique("company_id"), R.compound_unique(["location_id", "device_os"]),
             R.compound_unique(["device_os", "location_id"]), R.unique("LOCATION_ID"),
             R.compound_unique(["company_id", "user_id", "company_id"])]
    together = {r["rule_no"]: (r["success"], r["element_count"], r["unexpected_count"])
                for r in R.evaluate_rules(edge, "s", rules).collect()}
    alone = {no: result(edge, rule)[:3] for no, rule in enumerate(rules, start=1)}
    assert together == alone
    assert together[2] == together[3] == (False, 9, 6)


def test_uniqueness_rules_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    rows = R.evaluate_rules(empty, "s", [R.unique("a"), R.compound_unique(["a", "b"])]).collect()
    assert [(r["element_count"], r["unexpected_count"], r["success"]) for r in rows] == [(0, 0, True)] * 2


def test_decreasing_with_one_order_key_holding_most_rows(spark):
    # A third of the rows (and more) share one order key; their values are equal.
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") < 12000, F.lit(0)).otherwise(F.col("id")).alias("pos"),
        F.when(F.col("id") < 12000, F.lit(5)).otherwise(F.col("id") % 11).alias("v"),
    )
    values = [5] * 12000 + [i % 11 for i in range(12000, n)]
    rises = sum(1 for a, b in zip(values, values[1:]) if b > a)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = result(df, R.decreasing("v", [("pos", True)]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == (False, n, rises, None)


def test_unreadable_bound_fails_the_rule(spark):
    df = spark.createDataFrame([(1, 2.0), (5, None)], "k int, v double")
    assert result(df, R.between("k", "abc", None))[:3] == (False, 2, 2)
    assert result(df, R.between("v", None, "n/a"))[:3] == (False, 1, 1)
    assert result(df, R.between("k", "0", "9"))[:3] == (True, 2, 0)


def test_column_names_with_dots_and_blanks(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "`a.b` int, `c d` int")
    rules = [R.unique("a.b"), R.not_null("A.B"), R.compound_unique(["a.b", "c d"]),
             R.decreasing("c d", [("a.b", True)]), R.between("c d", 1, 2)]
    rows = {r["rule_no"]: (r["element_count"], r["unexpected_count"])
            for r in R.evaluate_rules(df, "s", rules).collect()}
    assert rows == {1: (2, 2), 2: (3, 1), 3: (3, 0), 4: (3, 1), 5: (3, 1)}


@pytest.mark.parametrize("name", ["check_decreasing", "check_unique", "check_compound_unique",
                                  "validate_suite"])
def test_checks_do_not_depend_on_partitioning(spark, mid_dir, duck_mid, name):
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert_same(getattr(chk, name)(spark, mid_dir), duck_mid, CHECKS[name])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
