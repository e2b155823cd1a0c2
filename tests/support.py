"""Comparison helpers for Spark results against DuckDB statements and hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from workpulse.schema import EVENT_SCHEMA


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _order(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=_order)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in con.sql(sql).fetchall()), key=_order)


def assert_same(df: DataFrame, con, sql: str) -> None:
    columns = [d[0] for d in con.sql(sql).description]
    assert df.columns == columns
    got, expected = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(expected)
    assert got == expected


def utc(text: str | None) -> dt.datetime | None:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS' text."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def events_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """An event feed from rows of (company, location, user, created text, area, action, os).

    received_at is set one minute after created_at, or to a fixed time when
    created_at is NULL.
    """
    full = []
    for company, location, user, created, area, action, os_name in rows:
        when = utc(created)
        received = (when + dt.timedelta(minutes=1)) if when else utc("2024-06-30 00:00:00")
        full.append((company, location, user, when, area, action, os_name, received))
    return spark.createDataFrame(full, EVENT_SCHEMA)


# The edge rows of the reports: each row is made up for the tests and exercises
# one corner (day 7 against day 8, spellings, NULL keys, NULL times).
EDGE_ROWS = [
    (1, 10, 100, "2024-01-07 23:59:59", "Timesheets", "view", "ios"),
    (1, 10, 101, "2024-01-20 09:00:00", "Schedule", "view", "ios"),
    (2, 10, 200, "2024-01-08 00:00:00", "Timesheets", "edit", "android"),
    (3, 20, 300, "2024-01-25 09:00:00", "Schedule", "view", "web"),
    (3, 20, 300, "2024-03-01 00:00:00", "timesheets", "view", None),
    (4, 30, 400, "2024-01-03 12:00:00", "TIMESHEETS", "view", "ios"),
    (5, 30, 500, None, "Timesheets", "view", "ios"),
    (6, None, 600, "2024-01-02 08:00:00", None, "view", "web"),
    (None, None, 700, "2024-01-01 00:00:00", "timesheets", "view", None),
    (7, None, 800, "2024-01-04 10:00:00", "Schedule", "view", None),
    (7, None, 800, "2024-01-15 10:00:00", "Timesheets", "view", "web"),
]
