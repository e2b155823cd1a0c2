"""Relational building blocks: projection, filters, grouped counts, ordering, limits.

These are the general forms behind the stock reports, each a thin composition
of DataFrame operators so that Catalyst keeps pruning columns and pushing
filters into the scan. Defaults reproduce the event-feed questions they were
written for; every column name and constant is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.functions.dates import utc_day_of_month, utc_day_text
from workpulse.functions.values import is_one_of, label_if, parse_int_text
from workpulse.operators.ranking import with_position
from workpulse.operators.reports import (
    TIMESHEET_AREAS,
    check_row_limit,
    events_by_location_device,
    first_week_timesheet_use,
)

# Device platforms written exactly as phones report them.
PHONE_PLATFORMS: tuple[str, ...] = ("ios", "android")


def project_alias(events: DataFrame) -> DataFrame:
    """Company and location as stored, plus ``event_day``: the UTC day of month of ``created_at``."""
    return events.select(
        "company_id", "location_id", utc_day_of_month("created_at").alias("event_day")
    )


def filter_not_null(events: DataFrame, column: str = "location_id") -> DataFrame:
    """Rows whose ``column`` is not NULL; the test is pushed into the Parquet scan."""
    return events.where(F.col(column).isNotNull())


def match_any_of(events: DataFrame, column: str = "product_area",
                 values: Sequence[str] = TIMESHEET_AREAS) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (case, blanks and all)."""
    return events.where(is_one_of(column, values))


def compare_and(events: DataFrame) -> DataFrame:
    """Rows with a timesheet spelling and a UTC day of month of at most 7.

    An unknown conjunction (NULL area or NULL time) drops the row.
    """
    return events.where(first_week_timesheet_use()).select(
        "company_id", "created_at", "product_area"
    )


def having(events: DataFrame, threshold: int = 20) -> DataFrame:
    """Per (location, device) counts, keeping only pairs with more than ``threshold`` events."""
    return events_by_location_device(events).where(F.col("total_events") > F.lit(threshold))


def derived_table(events: DataFrame) -> DataFrame:
    """Per company, the number of first-week timesheet events; 0 for companies with none."""
    return events.groupBy("company_id").agg(
        F.count_if(first_week_timesheet_use()).alias("total_instances")
    )


def count_by_key(events: DataFrame, key: str = "company_id", name: str = "total_count") -> DataFrame:
    """Rows per value of ``key``, NULL included as one key, as a 64-bit count."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_by_keys(events: DataFrame, keys: Sequence[str] = ("company_id", "event_action"),
                  name: str = "total_count") -> DataFrame:
    """Rows per occurring combination of ``keys``; NULL is an ordinary key value."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_count(events: DataFrame, key: str = "location_id", column: str = "event_action",
                      value: str = "clock_in", name: str = "clock_ins") -> DataFrame:
    """Per ``key``, the rows whose ``column`` equals ``value``; keys with none get 0."""
    return events.groupBy(key).agg(F.count_if(F.col(column) == F.lit(value)).alias(name))


def sort_desc(counts: DataFrame, value: str = "total_events",
              keys: Sequence[str] = ("location_id", "device_os")) -> DataFrame:
    """All rows ordered by ``value`` descending, then ``keys`` ascending (NULL first),
    numbered by a ``position`` column 1, 2, ... in that order."""
    order = [F.col(value).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return with_position(counts, order).withColumn("position", F.col("position").cast("int"))


def top_k(events: DataFrame, k: int = 50, by: str = "received_at") -> DataFrame:
    """The first ``k`` rows by ``by`` descending, ties by the other columns in table
    order, ascending with NULL last. Planned as a per-partition top-k and one merge."""
    check_row_limit(k)
    order: list[Column] = [F.col(by).desc()] + [
        F.col(c).asc_nulls_last() for c in events.columns if c != by
    ]
    return events.orderBy(*order).limit(k)


def label_phones(events: DataFrame, column: str = "device_os",
                 platforms: Sequence[str] = PHONE_PLATFORMS) -> DataFrame:
    """Company, platform and ``is_phone``; an unknown platform is not a phone, never NULL."""
    return events.select(
        "company_id", column, label_if(is_one_of(column, platforms)).alias("is_phone")
    )


def format_day(events: DataFrame) -> DataFrame:
    """``created_at`` and its UTC day of month as text ('1' to '31')."""
    return events.select("created_at", utc_day_text("created_at").alias("day_text"))


def cast_int(legacy: DataFrame, column: str = "LOCATION_ID") -> DataFrame:
    """Text ids and their 32-bit integer value, NULL where the text is not one."""
    return legacy.select(
        F.col(column).alias("raw_location"), parse_int_text(column).alias("location_id")
    )


# DuckDB statements over the stored tables that state what each operator returns.
PROJECT_ALIAS_SQL = """
SELECT company_id, location_id, CAST(day(created_at AT TIME ZONE 'UTC') AS INTEGER) AS event_day
FROM usage_events
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM usage_events WHERE location_id IS NOT NULL"

MATCH_ANY_OF_SQL = (
    "SELECT * FROM usage_events WHERE product_area IN ('Timesheets', 'timesheets')"
)

COMPARE_AND_SQL = """
SELECT company_id, created_at, product_area FROM usage_events
WHERE product_area IN ('Timesheets', 'timesheets') AND day(created_at AT TIME ZONE 'UTC') <= 7
"""

HAVING_SQL = """
SELECT location_id, device_os, count(*) AS total_events
FROM usage_events GROUP BY location_id, device_os HAVING count(*) > 20
"""

DERIVED_TABLE_SQL = """
SELECT company_id, total_instances FROM (
  SELECT company_id,
         count(*) FILTER (WHERE product_area IN ('Timesheets', 'timesheets')
                            AND day(created_at AT TIME ZONE 'UTC') <= 7) AS total_instances
  FROM usage_events GROUP BY company_id)
"""

COUNT_BY_KEY_SQL = "SELECT company_id, count(*) AS total_count FROM usage_events GROUP BY company_id"

COUNT_BY_KEYS_SQL = """
SELECT company_id, event_action, count(*) AS total_count
FROM usage_events GROUP BY company_id, event_action
"""

CONDITIONAL_COUNT_SQL = """
SELECT location_id, count(*) FILTER (WHERE event_action = 'clock_in') AS clock_ins
FROM usage_events GROUP BY location_id
"""

SORT_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, location_id ASC NULLS FIRST,
                                        device_os ASC NULLS FIRST) AS INTEGER) AS position,
       location_id, device_os, total_events
FROM (SELECT location_id, device_os, count(*) AS total_events
      FROM usage_events GROUP BY location_id, device_os)
"""

TOP_K_SQL = """
SELECT * FROM usage_events
ORDER BY received_at DESC, company_id NULLS LAST, location_id NULLS LAST, user_id NULLS LAST,
         created_at NULLS LAST, product_area NULLS LAST, event_action NULLS LAST,
         device_os NULLS LAST
LIMIT 50
"""

LABEL_PHONES_SQL = """
SELECT company_id, device_os, coalesce(device_os IN ('ios', 'android'), false) AS is_phone
FROM usage_events
"""

FORMAT_DAY_SQL = """
SELECT created_at, CAST(day(created_at AT TIME ZONE 'UTC') AS VARCHAR) AS day_text
FROM usage_events
"""

CAST_INT_SQL = r"""
SELECT LOCATION_ID AS raw_location,
       TRY_CAST(nullif(regexp_extract(trim(LOCATION_ID, E' \t\n\r\f'),
                                      '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS INTEGER)
           AS location_id
FROM legacy_events
"""
