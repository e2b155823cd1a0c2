"""Jobs over a data folder holding the stored tables as ``<name>.parquet``.

Each function takes a session and the folder and returns a DataFrame, so a
scheduler, a notebook or the command line can run any report, check or job by
name. Jobs that write tables put them under the session's shared folder
(``spark.checkpoint.dir``), in a place fixed by the job and its inputs, so a
rerun replaces or resumes its own earlier output.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workpulse.functions.dates import utc_month_start
from workpulse.functions.values import parse_int_text
from workpulse.operators import accounts, action_paths, activity, close_events, delivery, dependencies
from workpulse.operators import feed_health as health
from workpulse.operators import relational as rel
from workpulse.operators import reports as rep
from workpulse.operators import rules as R
from workpulse.operators import segments, shifts, time_clock
from workpulse.operators.reports import (
    EVENTS_BY_LOCATION_DEVICE_SQL,
    FIRST_WEEK_ACTIVITY_SQL,
    TOP_LOCATIONS_SQL,
)
from workpulse.operators.rules import (
    sql_between,
    sql_decreasing,
    sql_not_null,
    sql_row,
    sql_row_count,
    sql_schema_row,
    sql_unique,
)
from workpulse.operators.sketches import top_locations_approx as _approx
from workpulse.plans import jobs
from workpulse.plans import suites as S
from workpulse.plans.legacy import LEGACY_CONFORM_SQL, conform_legacy, quarantined_legacy
from workpulse.schema import INPUT_COLUMN_TYPES
from workpulse.session import is_folder, job_folder, table_path
from workpulse.sources.events import read_events, run_sql
from workpulse.sources.suite_store import load_stored_suites as _load
from workpulse.sources.suite_store import suite_drift as _drift
from workpulse.sources.suite_store import save_suites, stored_rules
from workpulse.sources.tables import VersionedTable
from workpulse.streaming import live_reports as live
from workpulse.streaming import open_shifts
from workpulse.streaming.ingest import ingest_event_files, read_ingested

TOP_N = 20


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "usage_events"))


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "legacy_events"))


def _suites(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rule_suites"))


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_folder(spark, job, table_path(data_dir, "usage_events"))


def _written(spark: SparkSession, job: str, data_dir: str, rows: DataFrame) -> DataFrame:
    """Rows that several rules read, written once so that each rule does not compute them again."""
    table = VersionedTable(spark, _folder(spark, job, data_dir))
    table.commit(rows)
    return table.read(rows.schema)


# Sources and SQL

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event feed exactly as stored."""
    return _events(spark, data_dir)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per action, through SQL over the feed registered as ``T``."""
    return run_sql(spark, _events(spark, data_dir))


# Relational building blocks

def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and location of every event with its UTC day of month."""
    return rel.project_alias(_events(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry a location."""
    return rel.filter_not_null(_events(spark, data_dir))


def match_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose product area is exactly one of the two timesheet spellings."""
    return rel.match_any_of(_events(spark, data_dir))


def compare_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet events in the first seven days of a month; unknown areas or times drop out."""
    return rel.compare_and(_events(spark, data_dir))


def having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-device pairs with more than 20 events."""
    return rel.having(_events(spark, data_dir), 20)


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week timesheet events per company, zero for companies with none."""
    return rel.derived_table(_events(spark, data_dir))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per company."""
    return rel.count_by_key(_events(spark, data_dir))


def count_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per company and action."""
    return rel.count_by_keys(_events(spark, data_dir))


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-ins per location, zero for locations with none."""
    return rel.conditional_count(_events(spark, data_dir))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-device counts ranked largest first, with their position."""
    return rel.sort_desc(rep.events_by_location_device(_events(spark, data_dir)))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 latest events received."""
    return rel.top_k(_events(spark, data_dir), 50)


def if_else(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event labelled phone or not by its exact platform name."""
    return rel.label_phones(_events(spark, data_dir))


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's UTC day of month as text."""
    return rel.format_day(_events(spark, data_dir))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy location ids as text and as 32-bit integers, NULL where unreadable."""
    return rel.cast_int(_legacy(spark, data_dir))


# Stock reports and their variants

def top_locations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` locations with the most events."""
    return rep.top_locations(_events(spark, data_dir), n)


def first_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, whether timesheets were used on days 1 to 7 of any month."""
    return rep.first_week_activity(_events(spark, data_dir))


def events_by_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location and device platform."""
    return rep.events_by_location_device(_events(spark, data_dir))


def first_week_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and calendar month, first-week timesheet use."""
    return rep.first_week_activity_by_month(_events(spark, data_dir))


def top_locations_from_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest locations ranked from the written location-by-device count table."""
    counts = VersionedTable(spark, _folder(spark, "device_counts", data_dir))
    counts.commit(rep.events_by_location_device(_events(spark, data_dir)))
    return rep.top_locations_from_counts(counts.read(), TOP_N)


def top_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 busiest locations, each count within 0.1% of the located rows."""
    return _approx(_events(spark, data_dir), TOP_N, 0.001)


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day, events that arrived more than an hour late, early or untimed."""
    return health.late_arrivals_by_day(_events(spark, data_dir), lag_hours=1)


def duplicate_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received day, rows delivered more than once."""
    return health.duplicate_events_by_day(_events(spark, data_dir))


def product_area_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clients spell each product area, with events per spelling."""
    return health.product_area_spellings(_events(spark, data_dir))


def foreign_location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at locations that belong to another account."""
    return health.foreign_location_events(_events(spark, data_dir))


def active_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, users and events per UTC month and product area."""
    return health.active_accounts_by_month(_events(spark, data_dir))


def open_clock_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, clock-ins with no later clock-out that day."""
    return time_clock.open_clock_ins(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of continuous use per user, split at pauses of more than 30 minutes."""
    return time_clock.user_sessions(_events(spark, data_dir))


def dormant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations silent for the last 30 days of the feed."""
    return accounts.dormant_locations(_events(spark, data_dir))


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per starting month and month of activity, over the feed and the legacy export."""
    current = _events(spark, data_dir).select("company_id", utc_month_start("received_at").alias("month"))
    legacy = conform_legacy(_legacy(spark, data_dir)).select("company_id", utc_month_start("created_at").alias("month"))
    return accounts.account_retention(current.unionByName(legacy))


# Legacy export and history

def legacy_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conformed export and its quarantine; return the conformed rows."""
    out = _folder(spark, "legacy_conform", data_dir)
    legacy = _legacy(spark, data_dir)
    conformed = VersionedTable(spark, f"{out}/conformed")
    conformed.commit(conform_legacy(legacy))
    VersionedTable(spark, f"{out}/quarantine").commit(quarantined_legacy(legacy))
    return conformed.read()


def _history(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    current = _events(spark, data_dir).select(*columns)
    return current.unionByName(conform_legacy(_legacy(spark, data_dir)).select(*columns))


def history_events_by_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location and platform over the feed and the readable legacy rows."""
    return rep.events_by_location_device(_history(spark, data_dir, ["location_id", "device_os"]))


def history_first_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week timesheet use per company over the feed and the readable legacy rows."""
    return rep.first_week_activity(
        _history(spark, data_dir, ["company_id", "product_area", "created_at"])
    )


def history_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest locations over the feed and every legacy row; times play no part."""
    current = _events(spark, data_dir).select("location_id")
    legacy = _legacy(spark, data_dir).select(parse_int_text("LOCATION_ID", signed=False).alias("location_id"))
    return rep.top_locations(current.unionByName(legacy), TOP_N)


# Stock suites

def suite_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input suite on the feed: seven column types."""
    return R.evaluate_rules(_events(spark, data_dir), "input", S.input_suite())


def suite_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest-locations suite on that report: shape, size, uniqueness, order."""
    report = rep.with_rank_position(rep.top_locations(_events(spark, data_dir), TOP_N))
    return R.evaluate_rules(report, "top_locations", S.top_locations_suite(TOP_N))


def suite_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-week suite on that report: columns, unique company, boolean flag."""
    report = rep.first_week_activity(_events(spark, data_dir))
    return R.evaluate_rules(report, "first_week_activity", S.first_week_suite())


def suite_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location-device suite on that report: columns, unique pair, positive counts."""
    report = _written(spark, "checked_location_device", data_dir, rep.events_by_location_device(_events(spark, data_dir)))
    return R.evaluate_rules(report, "events_by_location_device", S.location_device_suite())


# Accounts and deliveries over time

def account_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each active account to stop within 30 days, and whether it did."""
    return activity.account_lapse_risk(_events(spark, data_dir))


def unusual_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an account sent far fewer or more events than usual on that weekday."""
    return activity.unusual_activity_days(_events(spark, data_dir))


def near_repeat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that a client probably sent again, with a new time or a missing field."""
    return close_events.near_repeat_events(_events(spark, data_dir))


def shared_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on different devices at two locations at nearly the same time."""
    return close_events.shared_logins(_events(spark, data_dir))


def frequent_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of two to four actions that at least one session in a hundred contains."""
    return action_paths.frequent_action_paths(_events(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in six groups by the parts of the product that they use."""
    return segments.account_segments(_events(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's values and delays compared with the week before."""
    return delivery.delivery_drift(_events(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the feed that determine others in at least 95 of 100 rows."""
    return dependencies.column_dependencies(_events(spark, data_dir))


# Stored suites

def load_stored_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows of the current stored suites; unreadable versions are written aside."""
    rules, quarantine = _load(_suites(spark, data_dir))
    VersionedTable(spark, _folder(spark, "suite_quarantine", data_dir)).commit(quarantine)
    return rules


def suite_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current stored suites into this job's suite store, then load them back.

    Each save appends a new version per suite, so the loaded rules are those
    just saved, also those of types that no check supports.
    """
    suites = _suites(spark, data_dir)
    rules, _ = _load(suites)
    names = sorted(r["suite"] for r in rules.select("suite").distinct().collect())
    path = _folder(spark, "suite_store", data_dir)
    save_suites(spark, path, stored_rules(suites, names))
    loaded, _ = _load(spark.read.parquet(path))
    return loaded


def suite_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules added, removed or changed between each stored suite's two latest readable versions."""
    return _drift(_suites(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, names: list[str],
            default_order=()) -> DataFrame:
    suites = stored_rules(_suites(spark, data_dir), names)
    parts = [R.evaluate_rules(df, name, suites[name], default_order) for name in names]
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def validate_stored_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored feed suites applied to the event feed."""
    return _stored(spark, data_dir, _events(spark, data_dir), ["events_input", "events_quality"])


def legacy_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored legacy input suite applied to the legacy export as stored."""
    return _stored(spark, data_dir, _legacy(spark, data_dir), ["legacy_input"])


def validate_stored_result_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored report suites applied to freshly computed reports."""
    events = _events(spark, data_dir)
    suites = stored_rules(_suites(spark, data_dir), ["top_locations", "events_by_location_device"])
    top = R.evaluate_rules(rep.with_rank_position(rep.top_locations(events, TOP_N)),
                           "top_locations", suites["top_locations"], S.TOP_LOCATIONS_ORDER)
    report = _written(spark, "checked_location_device", data_dir, rep.events_by_location_device(events))
    pairs = R.evaluate_rules(report, "events_by_location_device", suites["events_by_location_device"])
    return functools.reduce(lambda a, b: a.unionByName(b), [top, pairs])


# Jobs that write tables

def report_job(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Write the three stock reports of the feed; one row per written table."""
    return jobs.report_job(spark, table_path(data_dir, "usage_events"), _folder(spark, "reports", data_dir), n)


def validated_report_job(spark: SparkSession, data_dir: str, n: int = TOP_N, save_suites: bool = False) -> DataFrame:
    """The report job, then the input and report suites: 24 result rows.

    With ``save_suites`` the suites are first saved to this job's suite store.
    """
    out = _folder(spark, "validated_reports", data_dir)
    return jobs.validated_report_job(spark, table_path(data_dir, "usage_events"), out, n,
                                     suite_store=f"{out}/suites", save_suites_first=save_suites)


def validation_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's reports only when it passes the input suite."""
    feeds = {name: table_path(data_dir, name) for name in ("usage_events", "legacy_events")}
    return jobs.validation_gate_job(spark, feeds, _folder(spark, "gated_reports", data_dir), TOP_N)


def partitioned_event_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed partitioned by UTC event date; rows per written date."""
    return jobs.partitioned_event_write(spark, table_path(data_dir, "usage_events"),
                                        _folder(spark, "events_by_date", data_dir))


def shift_staffing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shifts, and the clock events without a partner; return hours and peak staff per location and day."""
    return jobs.shift_staffing_job(spark, table_path(data_dir, "usage_events"), _folder(spark, "shifts", data_dir))


def compact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feed as fewer, larger Zstandard files in a versioned table."""
    return jobs.compact_events(spark, table_path(data_dir, "usage_events"),
                               _folder(spark, "compacted_events", data_dir))


def events_by_location_device_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each received day into stored location-device counts, each day once."""
    return jobs.merge_daily_counts(spark, table_path(data_dir, "usage_events"),
                                   _folder(spark, "daily_merged_counts", data_dir))


# Streaming reports over the feed's files

def _feed_files(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the feed, which may be stored as one file or as a folder."""
    path = table_path(data_dir, "usage_events")
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, "usage_events.parquet")


def _stream_output(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = _folder(spark, job, data_dir)
    return f"{base}/output", f"{base}/checkpoint"


def events_by_location_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-device counts kept current from the feed's files as a stream."""
    source, files = _feed_files(spark, data_dir)
    sink, checkpoint = _stream_output(spark, "live_location_device", data_dir)
    live.live_location_device_counts(spark, source, sink, checkpoint, file_glob=files)
    schema = T.StructType.fromDDL("location_id int, device_os string, total_events bigint")
    return live.latest_by_key(spark, sink, ["location_id", "device_os"], ["total_events"], schema)


def first_week_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week flags kept current from the feed's files as a stream."""
    source, files = _feed_files(spark, data_dir)
    sink, checkpoint = _stream_output(spark, "live_first_week", data_dir)
    live.live_first_week_activity(spark, source, sink, checkpoint, file_glob=files)
    schema = T.StructType.fromDDL("company_id int, timesheets_active_first_week boolean")
    return live.latest_by_key(spark, sink, ["company_id"], ["timesheets_active_first_week"], schema)


def top_locations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest locations kept current from the feed's files as a stream."""
    source, files = _feed_files(spark, data_dir)
    sink, checkpoint = _stream_output(spark, "live_top_locations", data_dir)
    live.live_top_locations(spark, source, sink, checkpoint, TOP_N, file_glob=files)
    schema = T.StructType.fromDDL("location_id int, total_count bigint")
    return live.latest_snapshot(spark, sink, schema).select("location_id", "total_count")


def live_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event of the feed's files, each appended when it first arrives."""
    source, files = _feed_files(spark, data_dir)
    sink, checkpoint = _stream_output(spark, "live_unique_events", data_dir)
    live.live_unique_events(spark, source, sink, checkpoint, file_glob=files)
    return read_ingested(spark, sink)


def live_open_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-ins without a clock-out after 12 hours, with the feed replayed month by month as it arrived.

    Each call replays into a folder of its own.
    """
    folder = f"{_folder(spark, 'live_open_shifts', data_dir)}/{uuid.uuid4().hex}"
    for arrived in open_shifts.months_in_order(_events(spark, data_dir)):
        arrived.write.mode("append").parquet(f"{folder}/arrivals")
        open_shifts.live_open_shifts(spark, f"{folder}/arrivals", f"{folder}/out", f"{folder}/progress")
    return open_shifts.reported_shifts(spark, f"{folder}/out")


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the feed's files that are new since the last run; return all rows taken in so far."""
    source, files = _feed_files(spark, data_dir)
    sink, checkpoint = _stream_output(spark, "ingested_events", data_dir)
    ingest_event_files(spark, source, sink, checkpoint, file_glob=files)
    return read_ingested(spark, sink)


# DuckDB statements over the stored tables that state what the jobs above return.

_CONFORMED_CTE = f"conformed AS ({LEGACY_CONFORM_SQL})"

HISTORY_EVENTS_BY_LOCATION_DEVICE_SQL = f"""
WITH {_CONFORMED_CTE},
both_feeds AS (SELECT location_id, device_os FROM usage_events
               UNION ALL SELECT location_id, device_os FROM conformed)
SELECT location_id, device_os, count(*) AS total_events FROM both_feeds
GROUP BY location_id, device_os
"""

HISTORY_FIRST_WEEK_ACTIVITY_SQL = f"""
WITH {_CONFORMED_CTE},
both_feeds AS (SELECT company_id, product_area, created_at FROM usage_events
               UNION ALL SELECT company_id, product_area, created_at FROM conformed)
SELECT company_id,
       count(*) FILTER (WHERE product_area IN ('Timesheets', 'timesheets')
                          AND day(created_at AT TIME ZONE 'UTC') <= 7) > 0
           AS timesheets_active_first_week
FROM both_feeds GROUP BY company_id
"""

ACCOUNT_RETENTION_SQL = f"""
WITH {_CONFORMED_CTE},
active AS (
  SELECT company_id, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month FROM usage_events
  UNION SELECT company_id, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) FROM conformed),
started AS (
  SELECT company_id, min(month) AS first_month FROM active WHERE company_id IS NOT NULL GROUP BY company_id),
sizes AS (SELECT first_month, count(*) AS starting_accounts FROM started GROUP BY first_month)
SELECT first_month, month, count(*) AS active_accounts, any_value(starting_accounts) AS starting_accounts
FROM active JOIN started USING (company_id) JOIN sizes USING (first_month)
WHERE month IS NOT NULL GROUP BY first_month, month
"""

HISTORY_TOP_LOCATIONS_SQL = r"""
WITH both_feeds AS (
  SELECT location_id FROM usage_events
  UNION ALL
  SELECT TRY_CAST(nullif(regexp_extract(trim(LOCATION_ID, E' \t\n\r\f'),
                                        '^([0-9]+)(\.0*)?$', 1), '') AS INTEGER)
  FROM legacy_events)
SELECT location_id, count(*) AS total_count FROM both_feeds WHERE location_id IS NOT NULL
GROUP BY location_id ORDER BY total_count DESC, location_id LIMIT 20
"""

_INPUT_TYPES_OF_FEED = [(name, expected, expected) for name, expected in INPUT_COLUMN_TYPES]

SUITE_INPUT_SQL = " UNION ALL ".join(
    sql_schema_row(no, "column_type", name, True, found, "input")
    for no, (name, _, found) in enumerate(_INPUT_TYPES_OF_FEED, start=1)
)


def _top_locations_suite_sql(expected_rows: int, suite: str = "top_locations") -> str:
    table = f"({TOP_LOCATIONS_SQL})"
    return " UNION ALL ".join([
        sql_schema_row(1, "column_exists", "LOCATION_ID", True, "IntegerType", suite),
        sql_schema_row(2, "column_exists", "TOTAL_COUNT", True, "LongType", suite),
        sql_schema_row(3, "column_type", "TOTAL_COUNT", True, "LongType", suite),
        sql_row_count(4, expected_rows, suite, table),
        sql_unique(5, "unique", ["location_id"], suite, table, "LOCATION_ID"),
        sql_not_null(6, "location_id", suite, table, "LOCATION_ID"),
        sql_decreasing(7, "total_count", "total_count DESC, location_id", suite, table, "TOTAL_COUNT"),
    ])


def _first_week_suite_sql(suite: str = "first_week_activity") -> str:
    table = f"({FIRST_WEEK_ACTIVITY_SQL})"
    return " UNION ALL ".join([
        sql_schema_row(1, "column_exists", "COMPANY_ID", True, "IntegerType", suite),
        sql_schema_row(2, "column_exists", "TIMESHEETS_ACTIVE_FIRST_WEEK", True, "BooleanType",
                       suite),
        sql_unique(3, "unique", ["company_id"], suite, table, "COMPANY_ID"),
        sql_schema_row(4, "column_type", "TIMESHEETS_ACTIVE_FIRST_WEEK", True, "BooleanType", suite),
    ])


def _location_device_suite_sql(outside: str, suite: str = "events_by_location_device") -> str:
    table = f"({EVENTS_BY_LOCATION_DEVICE_SQL})"
    return " UNION ALL ".join([
        sql_schema_row(1, "column_exists", "LOCATION_ID", True, "IntegerType", suite),
        sql_schema_row(2, "column_exists", "DEVICE_OS", True, "StringType", suite),
        sql_schema_row(3, "column_exists", "TOTAL_EVENTS", True, "LongType", suite),
        sql_unique(4, "compound_unique", ["location_id", "device_os"], suite, table,
                   "LOCATION_ID,DEVICE_OS"),
        sql_schema_row(5, "column_type", "TOTAL_EVENTS", True, "LongType", suite),
        sql_between(6, "total_events", outside, suite, table, "TOTAL_EVENTS"),
    ])


SUITE_TOP_LOCATIONS_SQL = _top_locations_suite_sql(TOP_N)
SUITE_FIRST_WEEK_SQL = _first_week_suite_sql()
SUITE_LOCATION_DEVICE_SQL = _location_device_suite_sql("total_events <= 0")

VALIDATED_REPORT_JOB_SQL = " UNION ALL ".join(
    [SUITE_INPUT_SQL, SUITE_TOP_LOCATIONS_SQL, SUITE_FIRST_WEEK_SQL, SUITE_LOCATION_DEVICE_SQL]
)

VALIDATE_STORED_RESULT_SUITES_SQL = " UNION ALL ".join([
    # The stored busiest-locations suite expects 25 rows; the stored pair suite
    # asks for counts of at least 1.
    _top_locations_suite_sql(25),
    _location_device_suite_sql("total_events < 1"),
])

VALIDATE_STORED_SUITE_SQL = " UNION ALL ".join(
    [sql_schema_row(no, "column_type", name, True, expected, "events_input")
     for no, (name, expected) in enumerate(INPUT_COLUMN_TYPES, start=1)]
    + [
        sql_schema_row(8, "column_exists", "received_at", True, "TimestampType", "events_input"),
        sql_schema_row(1, "column_exists", "region", False, None, "events_quality"),
        sql_not_null(2, "company_id", "events_quality"),
        sql_not_null(3, "location_id", "events_quality"),
        sql_between(4, "user_id", "user_id < 1 OR user_id > 2147483647", "events_quality"),
        sql_between(5, "created_at",
                    "created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
                    " OR created_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'", "events_quality"),
        sql_unique(6, "compound_unique", ["company_id", "user_id", "created_at", "event_action"],
                   "events_quality"),
        sql_row(7, "expect_column_values_to_match_regex", "device_os", "false", "NULL", "NULL",
                "'unsupported'", "events_quality"),
    ]
)

# Types of the legacy export as stored: 64-bit ids, text location and time.
_LEGACY_TYPES = ("LongType", "StringType", "LongType", "StringType",
                 "StringType", "StringType", "StringType")

LEGACY_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    sql_schema_row(no, "column_type", name, found == expected, found, "legacy_input")
    for no, ((name, expected), found) in enumerate(zip(INPUT_COLUMN_TYPES, _LEGACY_TYPES), start=1)
)

REPORT_JOB_SQL = f"""
SELECT 'top_locations' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({TOP_LOCATIONS_SQL})
UNION ALL
SELECT 'first_week_activity', CAST(count(*) AS BIGINT) FROM ({FIRST_WEEK_ACTIVITY_SQL})
UNION ALL
SELECT 'events_by_location_device', CAST(count(*) AS BIGINT) FROM ({EVENTS_BY_LOCATION_DEVICE_SQL})
"""

VALIDATION_GATE_JOB_SQL = """
SELECT 'usage_events' AS feed, CAST(0 AS BIGINT) AS rules_failed, true AS reports_written
UNION ALL SELECT 'legacy_events', CAST(4 AS BIGINT), false
"""

PARTITIONED_EVENT_WRITE_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS row_count
FROM usage_events GROUP BY event_date
"""
