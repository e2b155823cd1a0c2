"""Reports on how accounts and their locations stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import MICROS_PER_DAY


def dormant_locations(events: DataFrame, days: int = 30) -> DataFrame:
    """Locations without an event in the ``days`` days before the feed's last arrival.

    Returns ``company_id, location_id, last_received_at``; the account is the one
    on most of the location's rows, ties to the smaller id, NULL if none is named.
    Arrival times decide, so a wrong device clock plays no part.
    """
    counts = events.groupBy("location_id", "company_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last")
    )
    # The most rows first, then the smaller account; NULL accounts take no part.
    owner = F.min_by("company_id", F.when(F.col("company_id").isNotNull(), F.struct(-F.col("n"), F.col("company_id"))))
    locations = counts.groupBy("location_id").agg(owner.alias("company_id"), F.max("last").alias("last_received_at"))
    feed_end = locations.agg(F.max("last_received_at").alias("feed_end"))
    silent = F.unix_micros("feed_end") - F.unix_micros("last_received_at") > F.lit(days * MICROS_PER_DAY)
    # One row holds the feed's end.
    return locations.join(F.broadcast(feed_end), silent).where(F.col("location_id").isNotNull()).select(
        "company_id", "location_id", "last_received_at"
    )


def account_retention(activity: DataFrame) -> DataFrame:
    """Accounts of each starting month that are active in later months.

    ``activity(company_id, month)`` has any number of rows per account and month.
    Returns ``first_month, month, active_accounts, starting_accounts``; months
    in which no account of a starting month is active are absent.
    """
    active = activity.where("company_id IS NOT NULL AND month IS NOT NULL").distinct()
    first = F.min("month").over(Window.partitionBy("company_id"))
    counts = active.withColumn("first_month", first).groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("active_accounts")
    )
    # In its first month every account is active; the table has one row per pair of months.
    starting = F.max(F.when(F.col("month") == F.col("first_month"), F.col("active_accounts")))
    return counts.withColumn("starting_accounts", starting.over(Window.partitionBy("first_month")))


# DuckDB statement over the stored feed that states what the report returns.
DORMANT_LOCATIONS_SQL = """
WITH owners AS (
  SELECT location_id, company_id, row_number() OVER (
    PARTITION BY location_id ORDER BY company_id IS NULL, count(*) DESC, company_id) AS n
  FROM usage_events GROUP BY location_id, company_id
), latest AS (
  SELECT location_id, max(received_at) AS last_received_at FROM usage_events GROUP BY location_id
)
SELECT company_id, location_id, last_received_at FROM latest JOIN owners USING (location_id)
WHERE n = 1 AND last_received_at < (SELECT max(received_at) FROM usage_events) - INTERVAL 720 HOUR
"""
