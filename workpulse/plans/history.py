"""One table of all events, from the current feed and the legacy export."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.dates import MICROS_PER_DAY, utc_month_start
from workpulse.functions.values import plain_text
from workpulse.plans.legacy import LEGACY_CONFORM_SQL, conform_legacy, quarantined_legacy
from workpulse.schema import EVENT_SCHEMA
from workpulse.session import job_folder, table_path
from workpulse.sources.events import read_events
from workpulse.sources.tables import VersionedTable

#: Columns by which usage is summarised.
BREAKDOWN = ("month", "product_area", "device_os")
#: Stands for a missing month while rows are counted.
NO_MONTH = -(2**31)
#: Rows that are counted together.
PART_ROWS = 100_000


def distinct_events(events: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every distinct event of the feed and of the conformed export, with its UTC month.

    Rows equal in all eight columns, NULL equal to NULL, are one event that was
    delivered more than once. Exported events have no time of receipt.
    """
    exported = conform_legacy(legacy).drop("export_batch").withColumn("received_at", F.lit(None).cast("timestamp"))
    names = EVENT_SCHEMA.names
    return (
        events.select(*names)
        .unionByName(exported.select(*names))
        .distinct()
        .withColumn("event_month", utc_month_start("created_at"))
    )


def event_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole event history partitioned by month, and unreadable exported rows aside.

    A rerun writes a new version of the table, which replaces the earlier one
    for readers. Returns the rows of the written table.
    """
    path = table_path(data_dir, "usage_events")
    folder = job_folder(spark, "event_history", path)
    legacy = spark.read.parquet(table_path(data_dir, "legacy_events"))
    rows = distinct_events(read_events(spark, path), legacy)
    # Ranges over all columns keep a month in few files and still split a month, or one instant, of any size.
    laid_out = rows.repartitionByRange("event_month", *EVENT_SCHEMA.names)
    table = VersionedTable(spark, f"{folder}/events")
    table.commit(laid_out, partition_by=["event_month"])
    VersionedTable(spark, f"{folder}/quarantine").commit(quarantined_legacy(legacy))
    return table.read(rows.schema)


def usage_summary(history: DataFrame) -> DataFrame:
    """Events, accounts and users for every combination of month, product area and device, and all subtotals.

    ``breakdown`` names the columns that a row is for; the others are NULL in it.
    Case, accent form and blanks of areas and devices do not matter. Rows are
    counted per account and user first, so subtotals are made from those counts.
    """
    parts = ["event_month", "product_area", "device_os"]
    counts = history.groupBy(*parts, "company_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    clean = counts.select(
        F.col("event_month").alias("month"), plain_text("product_area").alias("product_area"),
        plain_text("device_os").alias("device_os"), "company_id", "user_id", "n",
    )
    # Each id's rows meet in one task; rows without an id are only counted and go anywhere.
    anywhere = F.pmod(F.hash(*clean.columns), F.lit(1000))
    owner = lambda name, n: F.struct(
        F.lit(name).alias("kind"), F.col(name).isNotNull().alias("known"), F.coalesce(name, anywhere).alias("id"), n.cast("long").alias("n")
    )
    places = [F.coalesce(F.unix_date("month"), F.lit(NO_MONTH)).alias("month"), *(F.coalesce(name, F.lit("")).alias(name) for name in BREAKDOWN[1:])]
    owned = clean.select(*places, F.inline(F.array(owner("company_id", F.lit(0)), owner("user_id", F.col("n")))))
    ids = ["kind", "known", "id"]
    parts = owned.repartition(*ids).sortWithinPartitions(*ids).mapInPandas(
        _breakdown_counts, "breakdown string, month int, product_area string, device_os string, event_count bigint, account_count bigint, user_count bigint"
    )
    totals = parts.groupBy("breakdown", *BREAKDOWN).agg(*(F.sum(name).alias(name) for name in ("event_count", "account_count", "user_count")))
    month = F.when(F.col("month") != NO_MONTH, F.date_from_unix_date("month")).alias("month")
    return totals.select("breakdown", month, *(F.nullif(F.col(name), F.lit("")).alias(name) for name in BREAKDOWN[1:]), "event_count", "account_count", "user_count")


def _breakdown_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events and different ids for every breakdown, from rows in order of their id; partial sums."""
    held: list[pd.DataFrame] = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        if not held or (batch is not None and sum(map(len, held)) < PART_ROWS):
            continue
        rows = pd.concat(held, ignore_index=True)
        changes = np.logical_or.reduce([(rows[name] != rows[name].shift()).to_numpy() for name in ("kind", "known", "id")])
        # The last id may go on in the next batch.
        whole = len(rows) if batch is None else int(np.flatnonzero(changes)[-1])
        held = [rows[whole:].groupby(["kind", "known", "id", *BREAKDOWN], as_index=False)["n"].sum()] if whole < len(rows) else []
        if whole:
            yield _count_places(rows[:whole], np.cumsum(changes[:whole]))


def _count_places(rows: pd.DataFrame, owner: np.ndarray) -> pd.DataFrame:
    coded = {name: pd.factorize(rows[name]) for name in BREAKDOWN}
    known, users, n = rows["known"].to_numpy(), (rows["kind"] == "user_id").to_numpy(), rows["n"].to_numpy()
    found = []
    for names in (names for size in range(len(BREAKDOWN) + 1) for names in combinations(BREAKDOWN, size)):
        place = np.zeros(len(rows), "int64")
        for name in names:
            place = place * len(coded[name][1]) + coded[name][0]
        _, first, place = np.unique(place, return_index=True, return_inverse=True)
        once = np.unique(owner * len(first) + place, return_index=True)[1]
        once = once[known[once]]
        count = lambda at, weights=None: np.bincount(place[at], weights, len(first)).astype("int64")
        found.append(pd.DataFrame({
            "breakdown": ",".join(names),
            **{name: rows[name].to_numpy()[first] if name in names else (NO_MONTH if name == "month" else "") for name in BREAKDOWN},
            "event_count": count(slice(None), n), "account_count": count(once[~users[once]]), "user_count": count(once[users[once]]),
        }))
    return pd.concat(found)


def usage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage summary of the whole event history; a rerun replaces it for readers."""
    path = table_path(data_dir, "usage_events")
    rows = usage_summary(distinct_events(read_events(spark, path), spark.read.parquet(table_path(data_dir, "legacy_events"))))
    table = VersionedTable(spark, job_folder(spark, "usage_summary", path))
    table.commit(rows)
    return table.read(rows.schema)


def active_users(events: DataFrame, days: int = 90) -> DataFrame:
    """``active_id`` of each user with an event received at most ``days`` before the feed's last."""
    last = events.agg(F.max(F.unix_micros("received_at")).alias("last"))
    users = events.groupBy("user_id").agg(F.max(F.unix_micros("received_at")).alias("seen")).where(F.col("user_id").isNotNull())
    # One row holds the feed's end.
    return users.join(F.broadcast(last), F.col("seen") >= F.col("last") - days * MICROS_PER_DAY).select(F.col("user_id").alias("active_id"))


def without_inactive(rows: DataFrame, active: DataFrame, column: str = "user_id") -> DataFrame:
    """The same rows, with the user's id only where it is in ``active(active_id)``."""
    known = rows.join(active, F.col(column) == F.col("active_id"), "left")
    return known.select(*(F.col("active_id").cast(rows.schema[name].dataType).alias(name) if name == column else name for name in rows.columns))


def forget_inactive_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event history, and the unreadable exported rows, without the ids of long inactive users.

    No row is dropped or merged. Nothing with an inactive user's id is written on
    the way. Versions of earlier runs stay until an operator removes them; they
    can hold ids of users who were active at the time.
    """
    path = table_path(data_dir, "usage_events")
    folder = job_folder(spark, "forget_inactive_users", path)
    events, legacy = read_events(spark, path), spark.read.parquet(table_path(data_dir, "legacy_events"))
    active = active_users(events)
    rows = without_inactive(distinct_events(events, legacy), active)
    table = VersionedTable(spark, f"{folder}/events")
    table.commit(rows.repartitionByRange("event_month", *EVENT_SCHEMA.names), partition_by=["event_month"])
    VersionedTable(spark, f"{folder}/quarantine").commit(without_inactive(quarantined_legacy(legacy), active, "USER_ID"))
    return table.read(rows.schema)


# DuckDB statements over the stored feed and export that state what the jobs return.
_HISTORY_SQL = f"""
history AS (
  SELECT *, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS event_month FROM (
    SELECT company_id, location_id, user_id, created_at, product_area, event_action, device_os, received_at FROM usage_events
    UNION
    SELECT company_id, location_id, user_id, created_at, product_area, event_action, device_os, NULL FROM ({LEGACY_CONFORM_SQL}))
)"""

USAGE_SUMMARY_SQL = rf"""
WITH {_HISTORY_SQL}, clean AS (
  SELECT event_month AS month, company_id, user_id,
         nullif(trim(regexp_replace(nfc_normalize(lower(product_area)), '[\s\x{{00A0}}]+', ' ', 'g')), '') AS product_area,
         nullif(trim(regexp_replace(nfc_normalize(lower(device_os)), '[\s\x{{00A0}}]+', ' ', 'g')), '') AS device_os
  FROM history
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(product_area) = 0 THEN 'product_area' END,
                 CASE WHEN grouping(device_os) = 0 THEN 'device_os' END) AS breakdown,
       month, product_area, device_os, count(*) AS event_count, count(DISTINCT company_id) AS account_count,
       count(DISTINCT user_id) AS user_count
FROM clean GROUP BY CUBE (month, product_area, device_os)
"""

FORGET_INACTIVE_USERS_SQL = f"""
WITH {_HISTORY_SQL}, active AS (
  SELECT DISTINCT user_id FROM usage_events
  WHERE received_at >= (SELECT max(received_at) FROM usage_events) - INTERVAL 2160 HOUR
)
SELECT h.company_id, h.location_id, a.user_id, h.created_at, h.product_area, h.event_action, h.device_os, h.received_at, h.event_month
FROM history h LEFT JOIN active a ON h.user_id = a.user_id
"""
