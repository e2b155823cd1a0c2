"""The stock event reports and their general forms.

Each report is one grouped aggregate. Spark plans it as a partial aggregate in
every scan task, one shuffle of partial results keyed by the group, and a final
aggregate, so a key that holds a large share of the rows (one busy account, one
busy location) is reduced to a single row per task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.functions.dates import utc_day_of_month, utc_month_start
from workpulse.functions.values import is_one_of

# The two spellings of the timesheets product area that count as timesheet use.
TIMESHEET_AREAS: tuple[str, ...] = ("Timesheets", "timesheets")
# A month's first week is its days 1 to 7.
FIRST_WEEK_LAST_DAY = 7


def check_row_limit(n: int) -> int:
    """Accept only a non-negative whole number of rows."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"row limit must be a non-negative integer, got {n!r}")
    return n


def first_week_timesheet_use(area: str = "product_area", created: str = "created_at",
                             areas: tuple[str, ...] = TIMESHEET_AREAS,
                             last_day: int = FIRST_WEEK_LAST_DAY) -> Column:
    """True for a row whose area is a timesheet spelling and whose UTC day is 1 to ``last_day``.

    NULL when the area or time is NULL; aggregates count only TRUE rows.
    """
    return is_one_of(area, areas) & (utc_day_of_month(created) <= F.lit(last_day))


def rank_and_cut(counts: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties settled by the smaller ``key``.

    ``orderBy`` next to ``limit`` becomes a per-partition top-n followed by one
    merge of at most n rows per partition (TakeOrderedAndProject). For a large n
    Spark sorts by range instead and takes the leading partitions.
    """
    check_row_limit(n)
    order = [F.col(value).desc(), F.col(key).asc()]
    return counts.orderBy(*order).limit(n)


# Column holding a ranked report's row positions, for order checks.
RANK_COLUMN = "_rank"


def with_rank_position(report: DataFrame) -> DataFrame:
    """Add each row's position in the report as stored, as ``_rank`` (0, 1, ...).

    Meant for a ranked report that is one partition in rank order: the output
    of ``rank_and_cut`` or a report written as one file. An order rule along
    ``_rank`` then checks the order the report actually has, which catches a
    report written out of order.
    """
    return report.withColumn(RANK_COLUMN, F.monotonically_increasing_id())


def top_locations(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` locations with the most events: ``location_id int, total_count bigint``.

    Events without a location are dropped (the IS NOT NULL filter reaches the
    Parquet scan); repeated rows count. Ties at the cut go to the smaller id.
    """
    counts = (
        events.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return rank_and_cut(counts, "location_id", "total_count", n)


def first_week_activity(events: DataFrame, areas: tuple[str, ...] = TIMESHEET_AREAS,
                        last_day: int = FIRST_WEEK_LAST_DAY) -> DataFrame:
    """Whether each company used timesheets on days 1 to 7 of any month (UTC).

    One row per company, the NULL company included; the flag is never NULL
    because ``count_if`` counts only rows where the test is TRUE. The test is
    evaluated inside the aggregate and never as a filter, which would lose the
    companies whose answer is FALSE.
    """
    use = first_week_timesheet_use(areas=areas, last_day=last_day)
    return events.groupBy("company_id").agg(
        (F.count_if(use) > 0).alias("timesheets_active_first_week")
    )


def first_week_activity_by_month(events: DataFrame) -> DataFrame:
    """Per company and UTC calendar month, whether timesheets were used on days 1 to 7."""
    use = first_week_timesheet_use()
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy("company_id", utc_month_start("created_at").alias("month"))
        .agg((F.count_if(use) > 0).alias("timesheets_active_first_week"))
    )


def events_by_location_device(events: DataFrame) -> DataFrame:
    """Events per (location, device platform); NULL is an ordinary key value."""
    return events.groupBy("location_id", "device_os").agg(
        F.count(F.lit(1)).alias("total_events")
    )


def top_locations_from_counts(counts: DataFrame, n: int = 20) -> DataFrame:
    """Busiest locations from a stored (location, device) count table.

    Rolling the much smaller count table up to locations gives the same rows as
    ranking the raw feed, without scanning the feed again.
    """
    per_location = (
        counts.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.sum("total_events").cast("bigint").alias("total_count"))
    )
    return rank_and_cut(per_location, "location_id", "total_count", n)


# DuckDB statements over the stored tables that state what each report returns.
TOP_LOCATIONS_SQL = """
SELECT location_id, count(*) AS total_count
FROM usage_events WHERE location_id IS NOT NULL
GROUP BY location_id ORDER BY total_count DESC, location_id LIMIT 20
"""

FIRST_WEEK_ACTIVITY_SQL = """
SELECT company_id,
       count(*) FILTER (WHERE product_area IN ('Timesheets', 'timesheets')
                          AND day(created_at AT TIME ZONE 'UTC') <= 7) > 0
           AS timesheets_active_first_week
FROM usage_events GROUP BY company_id
"""

FIRST_WEEK_ACTIVITY_BY_MONTH_SQL = """
SELECT company_id,
       CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) FILTER (WHERE product_area IN ('Timesheets', 'timesheets')
                          AND day(created_at AT TIME ZONE 'UTC') <= 7) > 0
           AS timesheets_active_first_week
FROM usage_events WHERE created_at IS NOT NULL
GROUP BY ALL
"""

EVENTS_BY_LOCATION_DEVICE_SQL = """
SELECT location_id, device_os, count(*) AS total_events
FROM usage_events GROUP BY location_id, device_os
"""
