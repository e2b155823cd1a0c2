"""Jobs that read the event feed and write tables.

Every job writes with Spark's commit protocol, so a lost executor only reruns
its tasks. Every table a job writes is a ``VersionedTable``: each run commits a
new version in a new folder, readers keep the last complete version until the
commit, nothing is overwritten or deleted, and the job that must never count an
input twice (the daily merge) resumes where its last commit ended.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.dates import MICROS_PER_DAY, utc_date
from workpulse.operators.reports import (
    events_by_location_device,
    first_week_activity,
    top_locations_from_counts,
    with_rank_position,
)
from workpulse.operators.rules import evaluate_rules
from workpulse.operators.shifts import paired_clock_events, shift_staffing
from workpulse.plans import suites as S
from workpulse.schema import RESULT_SCHEMA
from workpulse.sources.events import read_events, register_view
from workpulse.sources.suite_store import save_suites
from workpulse.sources.tables import VersionedTable

log = logging.getLogger(__name__)

_EPOCH_DATE = dt.date(1970, 1, 1)

REPORTS: tuple[str, ...] = ("top_locations", "first_week_activity", "events_by_location_device")

_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
)


def commit_counted(df: DataFrame, path: str) -> int:
    """Commit ``df`` as the next version of the table at ``path``; return its row count.

    The count is observed while the rows are written, so it costs no extra job.
    Earlier versions stay on disk and readers move to the new one at commit.
    """
    observation = Observation()
    VersionedTable(df.sparkSession, path).commit(
        df.observe(observation, F.count(F.lit(1)).alias("rows"))
    )
    return int(observation.get["rows"])


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current version of a report written by ``write_reports``."""
    return VersionedTable(spark, f"{out_dir.rstrip('/')}/{name}").read()


def write_reports(events: DataFrame, out_dir: str, n: int = 20) -> dict[str, int]:
    """Write the three stock reports of ``events`` under ``out_dir`` as new versions.

    Each report is a versioned table, so a rerun replaces what readers see
    without deleting the earlier copy. The location-by-device counts are
    written first and the busiest locations are ranked from that written table,
    which is far smaller than the feed, so the feed is scanned twice (two and
    three columns) rather than three times.
    """
    out = out_dir.rstrip("/")
    spark = events.sparkSession
    written = {}
    written["events_by_location_device"] = commit_counted(
        events_by_location_device(events), f"{out}/events_by_location_device"
    )
    counts = read_report(spark, out, "events_by_location_device")
    # n rows in rank order, kept as one file so readers see the rank order.
    written["top_locations"] = commit_counted(
        top_locations_from_counts(counts, n).coalesce(1), f"{out}/top_locations"
    )
    written["first_week_activity"] = commit_counted(
        first_week_activity(events), f"{out}/first_week_activity"
    )
    return written


def report_job(spark: SparkSession, events_path: str, out_dir: str, n: int = 20,
               view: str = "T") -> DataFrame:
    """Load the feed once, name it for SQL, and write the three stock reports.

    Returns one row per written table: ``report, row_count``.
    """
    register_view(read_events(spark, events_path), view)
    written = write_reports(spark.table(view), out_dir, n)
    return spark.createDataFrame([(k, written[k]) for k in REPORTS], _SUMMARY_SCHEMA)


def validated_report_job(spark: SparkSession, events_path: str, out_dir: str, n: int = 20,
                         suite_store: str | None = None, save_suites_first: bool = False,
                         view: str = "T") -> DataFrame:
    """The report job with validation: the input suite on the feed and each report's
    suite on its written table, 24 result rows in suite order.

    Failed rules are logged and returned; nothing is removed and nothing raised.
    With ``save_suites_first`` the four suites are saved to ``suite_store``
    before they are evaluated.
    """
    report_job(spark, events_path, out_dir, n, view)
    out = out_dir.rstrip("/")
    suites = S.stock_suites(n)
    if save_suites_first:
        if not suite_store:
            raise ValueError("saving suites needs a suite store path")
        save_suites(spark, suite_store, suites)
    targets = {
        "input": spark.table(view),
        "top_locations": with_rank_position(read_report(spark, out, "top_locations")),
        "first_week_activity": read_report(spark, out, "first_week_activity"),
        "events_by_location_device": read_report(spark, out, "events_by_location_device"),
    }
    parts = [evaluate_rules(targets[name], name, rules) for name, rules in suites.items()]
    return report_failures(functools.reduce(lambda a, b: a.unionByName(b), parts))


def report_failures(results: DataFrame) -> DataFrame:
    """Evaluate a result table once, log its failed rules, and return its rows.

    Result tables hold one row per rule, so they are gathered on the driver; the
    returned DataFrame is built from those rows and is not evaluated again.
    """
    rows = results.collect()
    for row in rows:
        if not row["success"]:
            log.warning("rule failed: suite=%s rule_no=%s rule=%s target=%s observed=%s",
                        row["suite"], row["rule_no"], row["rule"], row["target"], row["observed"])
    return results.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


_GATE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("rules_failed", T.LongType()),
        T.StructField("reports_written", T.BooleanType()),
    ]
)


def validation_gate_job(spark: SparkSession, feeds: Mapping[str, str], out_dir: str,
                        n: int = 20) -> DataFrame:
    """For each feed, check the input suite first and write its reports only if all pass.

    The input suite is schema-only, so the check reads no rows. A failing
    feed's earlier reports under ``out_dir/<feed>`` stay as they were.
    """
    rows = []
    for feed, path in feeds.items():
        events = read_events(spark, path)
        results = evaluate_rules(events, "input", S.input_suite())
        failed = sum(1 for r in results.collect() if not r["success"])
        if failed == 0:
            write_reports(events, f"{out_dir.rstrip('/')}/{feed}", n)
        else:
            log.warning("feed %s failed %d input rules; its reports are not written", feed, failed)
        rows.append((feed, failed, failed == 0))
    return spark.createDataFrame(rows, _GATE_SCHEMA)


def partitioned_event_write(spark: SparkSession, events_path: str, table_path: str,
                            max_records_per_file: int | None = None) -> DataFrame:
    """Write the feed partitioned by ``event_date`` (UTC date of ``created_at``).

    Each run writes the next version of the versioned table at ``table_path``,
    so readers keep the previous complete copy until the new one is committed
    and a rerun replaces the table rather than adding to it. Rows are
    range-partitioned by (event_date, received_at) before writing, so each task
    writes one or two dates and a busy date is split across tasks by sampled
    bounds; a NULL time lands in the NULL partition. Returns one row per written
    partition with its row count, read back from the committed version.
    """
    events = read_events(spark, events_path)
    # The input row id makes every range key distinct, so even one instant
    # holding a third of all rows is split across tasks.
    dated = events.withColumn("event_date", utc_date("created_at")).withColumn(
        "_row_id", F.monotonically_increasing_id()
    )
    laid_out = dated.repartitionByRange("event_date", "received_at", "_row_id").drop("_row_id")
    table = VersionedTable(spark, table_path)
    table.commit(laid_out, max_records_per_file=max_records_per_file, partition_by=["event_date"])
    return table.read(laid_out.schema).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))


# Zstandard Parquet is typically a little smaller than the Snappy input.
_ZSTD_SIZE_RATIO = 0.8


def compact_events(spark: SparkSession, source_path: str, table_path: str,
                   target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the event files at ``source_path`` as fewer, larger Zstandard files.

    The copy is the next version of the versioned table at ``table_path``;
    readers keep seeing the previous version until the copy is complete and
    committed. File sizes come from a listing, which reads no rows. Tasks merge
    input splits without a shuffle and begin a new file after the number of rows
    that fills one, so a target below the size of an input file is kept as well.
    Returns the rows of the new version.
    """
    if target_file_bytes <= 0:
        raise ValueError("target file size must be positive")
    source = spark.read.parquet(source_path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(source_path).agg(F.sum("length")).first()
    )
    files = max(1, math.ceil((listing[0] or 0) * _ZSTD_SIZE_RATIO / target_file_bytes))
    table = VersionedTable(spark, table_path)
    table.commit(source.coalesce(files), compression="zstd",
                 max_records_per_file=max(1, math.ceil(source.count() / files)))
    return table.read(source.schema)


def shift_staffing_job(spark: SparkSession, events_path: str, out_path: str) -> DataFrame:
    """Write the tables ``shifts`` and ``unpaired`` under ``out_path`` and return the staffing of each location and day.

    A rerun writes new versions, which replace the earlier ones for readers.
    """
    clock = VersionedTable(spark, f"{out_path}/clock_events")
    found = paired_clock_events(read_events(spark, events_path))
    clock.commit(found)
    found = clock.read(found.schema)
    shifts = VersionedTable(spark, f"{out_path}/shifts")
    rows = found.where("clocked_out_at IS NOT NULL").select(
        "user_id", "location_id", F.col("created_at").alias("clocked_in_at"), "clocked_out_at"
    )
    shifts.commit(rows)
    VersionedTable(spark, f"{out_path}/unpaired").commit(
        found.where("NOT paired").select("user_id", "location_id", "created_at", "event_action")
    )
    return shift_staffing(shifts.read(rows.schema))


_COUNTS_BY_DAY = "received_date date, location_id int, device_os string, total_events bigint"


def merged_counts(spark: SparkSession, store_path: str) -> DataFrame:
    """Stored (location, device) counts over all merged days."""
    days = VersionedTable(spark, store_path).read()
    if days is None:
        days = spark.createDataFrame([], _COUNTS_BY_DAY)
    return days.groupBy("location_id", "device_os").agg(
        F.sum("total_events").cast("bigint").alias("total_events")
    )


def merge_daily_counts(spark: SparkSession, events_path: str, store_path: str,
                       days_per_commit: int | None = None,
                       max_commits: int | None = None,
                       received_since: dt.date | None = None) -> DataFrame:
    """Merge each UTC day of received events into stored (location, device) counts.

    A batch is the rows received on one UTC date, and the store keeps the counts
    of each. A date is pending when the feed's number of rows for it differs
    from the stored one: it is new, or has grown since it was merged, as a day
    does that was merged before it was over. A pending date's counts are taken
    anew and replace its stored ones, so no row counts twice and none is missed.
    Pending dates are merged in date order, ``days_per_commit`` at a time (all
    when None); a stopped job resumes with the first unmerged date, and of two
    overlapping runs the later commit is refused. ``max_commits`` bounds the work
    of one run. ``received_since`` limits the search to arrivals from that UTC
    date on; the bound reaches the Parquet scan. Returns the stored counts.
    """
    table = VersionedTable(spark, store_path)
    feed = read_events(spark, events_path)
    if received_since is not None:
        since = (received_since - _EPOCH_DATE).days * MICROS_PER_DAY
        feed = feed.where(F.col("received_at") >= F.timestamp_micros(F.lit(since)))
    events = feed.select(
        "location_id", "device_os", "received_at", utc_date("received_at").alias("received_date")
    ).where(F.col("received_date").isNotNull())
    version = table.next_version()
    state = table.read()
    # Calendar days are few (one row per day), so the schedule is planned on the driver.
    received = {r[0]: r[1] for r in events.groupBy("received_date").count().collect()}
    merged = {} if state is None else {
        r[0]: r[1] for r in state.groupBy("received_date").agg(F.sum("total_events")).collect()
    }
    pending = sorted(d for d, rows in received.items() if merged.get(d) != rows)
    for day in pending:
        if day in merged:
            log.info("received day %s has changed from %d to %d rows", day, merged[day], received[day])
    step = days_per_commit or max(1, len(pending))
    for start in range(0, len(pending), step)[:max_commits]:
        dates = pending[start:start + step]
        low = (dates[0] - _EPOCH_DATE).days * MICROS_PER_DAY
        high = ((dates[-1] - _EPOCH_DATE).days + 1) * MICROS_PER_DAY
        batch = (
            events.where(
                (F.col("received_at") >= F.timestamp_micros(F.lit(low)))
                & (F.col("received_at") < F.timestamp_micros(F.lit(high)))
            )
            .where(F.col("received_date").isin(dates))
        )
        counts = batch.groupBy("received_date", "location_id", "device_os").agg(
            F.count(F.lit(1)).alias("total_events")
        )
        if state is not None:
            counts = state.where(~F.col("received_date").isin(dates)).unionByName(counts)
        table.commit(counts, batch_dates=dates, version=version)
        version, state = table.next_version(), table.read()
    return merged_counts(spark, store_path)
