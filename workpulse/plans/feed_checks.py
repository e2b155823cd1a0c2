"""Ad hoc data-quality checks of the event feed, one rule kind at a time.

Each function evaluates a short list of rules on ``usage_events`` in a data
folder and returns result rows (suite ``adhoc``), the way an analyst checks a
new delivery before trusting it. Beside each one is a DuckDB statement that
states the same result over the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.operators import rules as R
from workpulse.operators.rules import (
    sql_between,
    sql_decreasing,
    sql_not_null,
    sql_row,
    sql_row_count,
    sql_unique,
)
from workpulse.operators.sketches import distinct_estimates
from workpulse.plans.jobs import report_failures
from workpulse.session import table_path
from workpulse.sources.events import read_events


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "usage_events"))


def check_column_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a location column and a region column exist, matched without case."""
    rules = [R.column_exists("LOCATION_ID"), R.column_exists("region")]
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", rules)


CHECK_COLUMN_EXISTS_SQL = " UNION ALL ".join([
    sql_row(1, "column_exists", "LOCATION_ID", "true", "NULL", "NULL", "'IntegerType'"),
    sql_row(2, "column_exists", "region", "false", "NULL", "NULL", "NULL"),
])


def check_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the company and time columns have the expected Spark types."""
    rules = [
        R.column_type("company_id", "IntegerType"),
        R.column_type("company_id", "LongType"),
        R.column_type("created_at", "TimestampType"),
        R.column_type("region", "StringType"),
    ]
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", rules)


CHECK_COLUMN_TYPE_SQL = " UNION ALL ".join([
    sql_row(1, "column_type", "company_id", "true", "NULL", "NULL", "'IntegerType'"),
    sql_row(2, "column_type", "company_id", "false", "NULL", "NULL", "'IntegerType'"),
    sql_row(3, "column_type", "created_at", "true", "NULL", "NULL", "'TimestampType'"),
    sql_row(4, "column_type", "region", "false", "NULL", "NULL", "NULL"),
])


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feed has exactly 1000 rows."""
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", [R.row_count(1000)])


CHECK_ROW_COUNT_SQL = sql_row_count(1, 1000)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether company ids and location ids never repeat, counting repeated rows."""
    rules = [R.unique("company_id"), R.unique("location_id")]
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", rules)


CHECK_UNIQUE_SQL = " UNION ALL ".join([
    sql_unique(1, "unique", ["company_id"]),
    sql_unique(2, "unique", ["location_id"]),
])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether locations and arrival times are never NULL."""
    rules = [R.not_null("location_id"), R.not_null("received_at")]
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", rules)


CHECK_NOT_NULL_SQL = " UNION ALL ".join([
    sql_not_null(1, "location_id"),
    sql_not_null(2, "received_at"),
])


def check_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times that rise against arrival order: events that arrived late."""
    rule = R.decreasing("created_at", [("received_at", False), ("created_at", False)])
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", [rule])


CHECK_DECREASING_SQL = sql_decreasing(1, "created_at", "received_at DESC, created_at DESC")


def check_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether (company, user, time, action) never repeats: a proxy for double deliveries."""
    rule = R.compound_unique(["company_id", "user_id", "created_at", "event_action"])
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", [rule])


CHECK_COMPOUND_UNIQUE_SQL = sql_unique(
    1, "compound_unique", ["company_id", "user_id", "created_at", "event_action"]
)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether user, location and company ids lie in their expected ranges."""
    rules = [
        R.between("user_id", 1, 2147483647),
        R.between("location_id", 10000000, None, strict_min=True),
        R.between("company_id", 0, None),
    ]
    return R.evaluate_rules(_events(spark, data_dir), "adhoc", rules)


CHECK_BETWEEN_SQL = " UNION ALL ".join([
    sql_between(1, "user_id", "user_id < 1 OR user_id > 2147483647"),
    sql_between(2, "location_id", "location_id <= 10000000"),
    sql_between(3, "company_id", "company_id < 0"),
])


def check_unique_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids per column, to spot columns that cannot be unique."""
    return distinct_estimates(_events(spark, data_dir), ["company_id", "location_id", "user_id"])


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic shape and key checks of the feed, evaluated together; failures are logged."""
    rules = [
        R.column_exists("created_at"),
        R.column_type("received_at", "TimestampType"),
        R.not_null("received_at"),
        R.between("location_id", 1, None),
        R.compound_unique(["location_id", "device_os"]),
        R.row_count(0),
    ]
    return report_failures(R.evaluate_rules(_events(spark, data_dir), "feed_basic", rules))


VALIDATE_SUITE_SQL = " UNION ALL ".join([
    sql_row(1, "column_exists", "created_at", "true", "NULL", "NULL", "'TimestampType'", "feed_basic"),
    sql_row(2, "column_type", "received_at", "true", "NULL", "NULL", "'TimestampType'", "feed_basic"),
    sql_not_null(3, "received_at", "feed_basic"),
    sql_between(4, "location_id", "location_id < 1", "feed_basic"),
    sql_unique(5, "compound_unique", ["location_id", "device_os"], "feed_basic"),
    sql_row_count(6, 0, "feed_basic"),
])
