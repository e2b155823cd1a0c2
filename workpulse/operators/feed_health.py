"""Health of the event feed: late events, double deliveries and area spellings.

Devices send events late (hours to weeks), some report clocks far in the past
or future, and the collector sometimes stores an event twice. Two reports size
each effect per UTC date of ``received_at``, so a team knows how much a day's
reports still move after the day closes and how often deliveries repeat. A
third shows how clients spell each product area, since the timesheet reports
accept only exact spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import utc_date, utc_month_start

MICROS_PER_HOUR = 3_600_000_000


def late_arrivals_by_day(events: DataFrame, lag_hours: int = 1) -> DataFrame:
    """Per UTC received date: events, events received more than ``lag_hours`` after
    they happened, events dated after their arrival, and events with no time.

    One aggregate keyed by date, partially aggregated in every task.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (
        events.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay > F.lit(lag_hours * MICROS_PER_HOUR)).alias("late_events"),
            F.count_if(delay < F.lit(0)).alias("future_events"),
            F.count_if(F.col("created_at").isNull()).alias("untimed_events"),
        )
    )


def duplicate_events_by_day(events: DataFrame) -> DataFrame:
    """Per UTC received date: rows, distinct rows, and rows that repeat an earlier one.

    Exact copies share ``received_at``, so each copy group falls in one day.
    Counting copies needs one shuffle keyed by the whole row; groups are
    counted map-side first, then rolled up per day.
    """
    copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )


def foreign_location_events(events: DataFrame) -> DataFrame:
    """Events whose location belongs to another account.

    A location's owner is the account with the most events there (ties to the
    smaller id); events with a NULL location or account take no part. One row
    per location and foreign account: ``location_id, owner_company_id,
    company_id, events, location_events``. Everything comes from the per
    (location, account) counts, so the rows of a busy location are reduced
    map-side and never joined back.
    """
    pairs = (
        events.where(F.col("location_id").isNotNull() & F.col("company_id").isNotNull())
        .groupBy("location_id", "company_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    location = Window.partitionBy("location_id")
    ranked = location.orderBy(F.col("events").desc(), F.col("company_id").asc())
    owned = pairs.select(
        "location_id",
        F.first("company_id").over(ranked).alias("owner_company_id"),
        "company_id",
        "events",
        F.sum("events").over(location).alias("location_events"),
    )
    return owned.where(F.col("company_id") != F.col("owner_company_id"))


def active_accounts_by_month(events: DataFrame) -> DataFrame:
    """Per UTC month of ``created_at`` and product area as spelled: accounts and
    users with any event, and the events. Events without a time are left out;
    NULL accounts or users are not counted as one.

    Events are first reduced to one row per month, area, account and user, so the
    exact distinct counts expand that much smaller table and not the feed.
    """
    return (
        events.where(F.col("created_at").isNotNull())
        .groupBy(utc_month_start("created_at").alias("month"), "product_area", "company_id", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .groupBy("month", "product_area")
        .agg(
            F.count_distinct("company_id").alias("accounts"),
            F.count_distinct("user_id").alias("users"),
            F.sum("events").alias("events"),
        )
    )


# Runs of blanks, no-break spaces included, count as one blank in an area name.
_BLANKS = r"[\s\u00A0]+"
# Case-insensitive Unicode collation; composed and decomposed accents compare equal.
AREA_COLLATION = "UNICODE_CI"


def product_area_spellings(events: DataFrame) -> DataFrame:
    """Each raw product-area spelling with its area's most used spelling.

    Spellings belong to one area when they are equal after collapsing blanks
    and trimming, ignoring case, with composed and decomposed accents alike.
    Columns: ``area`` (the area's most used spelling, ties to the smaller),
    ``product_area`` (a raw spelling), ``events``, ``area_events`` (all events
    of the area) and ``spellings`` (raw spellings of the area). NULL is its own
    area. The window runs over the per-spelling counts, one row per distinct
    spelling, never over events.
    """
    per_spelling = events.groupBy("product_area").agg(F.count(F.lit(1)).alias("events"))
    cleaned = F.trim(F.regexp_replace("product_area", _BLANKS, " "))
    area = Window.partitionBy(F.collate(cleaned, AREA_COLLATION))
    ranked = area.orderBy(F.col("events").desc(), F.col("product_area").asc())
    return per_spelling.select(
        F.first("product_area").over(ranked).alias("area"),
        "product_area",
        "events",
        F.sum("events").over(area).alias("area_events"),
        F.count(F.lit(1)).over(area).alias("spellings"),
    )


# DuckDB statements over the stored feed that state what each report returns.
LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
       count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000) AS late_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) < 0) AS future_events,
       count(*) FILTER (WHERE created_at IS NULL) AS untimed_events
FROM usage_events GROUP BY received_date
"""

DUPLICATE_EVENTS_BY_DAY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date,
       CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated_rows
FROM (SELECT received_at, count(*) AS copies FROM usage_events
      GROUP BY company_id, location_id, user_id, created_at, product_area, event_action,
               device_os, received_at)
GROUP BY received_date
"""

PRODUCT_AREA_SPELLINGS_SQL = r"""
WITH per_spelling AS (
  SELECT product_area, count(*) AS events FROM usage_events GROUP BY product_area
), keyed AS (
  SELECT *, lower(nfc_normalize(trim(regexp_replace(product_area, '[\s\x{00A0}]+', ' ', 'g'))))
              AS area_key
  FROM per_spelling
)
SELECT first(product_area ORDER BY events DESC, product_area ASC)
           OVER (PARTITION BY area_key) AS area,
       product_area, events,
       sum(events) OVER (PARTITION BY area_key) AS area_events,
       count(*) OVER (PARTITION BY area_key) AS spellings
FROM keyed
"""

FOREIGN_LOCATION_EVENTS_SQL = """
WITH pairs AS (
  SELECT location_id, company_id, count(*) AS events FROM usage_events
  WHERE location_id IS NOT NULL AND company_id IS NOT NULL GROUP BY location_id, company_id
), owned AS (
  SELECT location_id,
         first(company_id ORDER BY events DESC, company_id ASC)
             OVER (PARTITION BY location_id) AS owner_company_id,
         company_id, events,
         sum(events) OVER (PARTITION BY location_id) AS location_events
  FROM pairs
)
SELECT * FROM owned WHERE company_id <> owner_company_id
"""

ACTIVE_ACCOUNTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, product_area,
       count(DISTINCT company_id) AS accounts, count(DISTINCT user_id) AS users,
       count(*) AS events
FROM usage_events WHERE created_at IS NOT NULL
GROUP BY month, product_area
"""
