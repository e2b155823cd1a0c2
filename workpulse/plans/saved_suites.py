"""Saved rule suites applied to any table by name, and first suites drafted from a feed."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.operators import rules as R
from workpulse.operators.reports import RANK_COLUMN, with_rank_position
from workpulse.plans import warehouse as W
from workpulse.plans.suites import TOP_LOCATIONS_ORDER
from workpulse.schema import RESULT_SCHEMA, type_name
from workpulse.session import job_folder, table_path
from workpulse.sources.events import read_events
from workpulse.sources.suite_store import load_stored_suites, readable_suites, save_suites
from workpulse.sources.tables import VersionedTable

# Datasets that a job computes. Any other dataset name means a stored table.
COMPUTED = {
    "legacy_conform_job": W.legacy_conform_job,
    "top_locations": W.top_locations,
    "first_week_activity": W.first_week_activity,
    "events_by_location_device": W.events_by_location_device,
    "history_top_locations": W.history_top_locations,
    "history_first_week_activity": W.history_first_week_activity,
    "history_events_by_location_device": W.history_events_by_location_device,
}
# Rows in which a drafted suite looks for repeated values before it counts a whole column.
FIRST_ROWS = 10_000
# Reports whose rows are in rank order.
RANKED = ("top_locations", "history_top_locations")

# The saved suites that apply to the legacy export and to the reports over the whole history.
HISTORY_PAIRS = (
    ("events_input", "legacy_conform_job"),
    ("events_quality", "legacy_conform_job"),
    ("top_locations", "history_top_locations"),
    ("first_week_activity", "history_first_week_activity"),
    ("events_by_location_device", "history_events_by_location_device"),
)


def evaluate_saved(suites: DataFrame, datasets: Mapping[str, DataFrame],
                   pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Result rows of each pair of suite name and dataset name, with the dataset's name first.

    The current version of each suite applies. A suite that is missing or cannot
    be read gives one row: rule 0, failed, 'no readable suite'. A dataset with
    recorded rank positions has them as its row order. No pairs give no rows.
    """
    spark = suites.sparkSession
    rules = readable_suites(suites, sorted({suite for suite, _ in pairs}))
    parts = [spark.createDataFrame([], RESULT_SCHEMA).select(F.lit("").alias("dataset"), "*")]
    for suite, dataset in pairs:
        if suite in rules:
            order = TOP_LOCATIONS_ORDER if RANK_COLUMN in datasets[dataset].columns else ()
            results = R.evaluate_rules(datasets[dataset], suite, rules[suite], order)
        else:
            missing = (suite, 0, None, None, False, None, None, "no readable suite")
            results = spark.createDataFrame([missing], RESULT_SCHEMA)
        parts.append(results.select(F.lit(dataset).alias("dataset"), "*"))
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def apply_saved_suites(spark: SparkSession, data_dir: str,
                       pairs: Sequence[tuple[str, str]] = HISTORY_PAIRS) -> DataFrame:
    """Apply saved suites to tables and reports, given as pairs of suite name and dataset name.

    Each report is computed once and written before its rules read it. Failed
    rules are rows of the result; they do not stop the job.
    """
    folder = job_folder(spark, "suite_datasets", table_path(data_dir, "usage_events"))
    datasets = {}
    for name in dict.fromkeys(dataset for _, dataset in pairs):
        if name in COMPUTED:
            rows = COMPUTED[name](spark, data_dir)
            table = VersionedTable(spark, f"{folder}/{name}")
            table.commit(with_rank_position(rows) if name in RANKED else rows)
            datasets[name] = table.read()
        else:
            datasets[name] = spark.read.parquet(table_path(data_dir, name))
    return evaluate_saved(spark.read.parquet(table_path(data_dir, "rule_suites")), datasets, pairs)


def draft_rules(table: DataFrame) -> list[R.Rule]:
    """Rules that every row of ``table`` satisfies, column by column.

    Each column must exist with its type. It must have no NULL and no repeated
    value if it has none now, and integers and times stay within today's range.
    """
    # A value that repeats among the first rows repeats in the table; only the other columns are counted whole, one at a time.
    first = R.evaluate_rules(table.limit(FIRST_ROWS), "draft", [R.unique(name) for name in table.columns]).collect()
    tests = [[R.not_null(name) for name in table.columns], *([R.unique(r["target"])] for r in first if r["success"])]
    holds = {(r["rule"], r["target"]): r["success"] for r in first}
    holds |= {(r["rule"], r["target"]): r["success"] for rules in tests for r in R.evaluate_rules(table, "draft", rules).collect()}
    ranged = [f for f in table.schema.fields if isinstance(f.dataType, (T.IntegralType, T.TimestampType))]
    limits = []
    for field in ranged:
        column = F.col(f"`{field.name}`")
        value = F.unix_micros(column) if isinstance(field.dataType, T.TimestampType) else column
        limits.append(F.struct(F.min(value).alias("low"), F.max(value).alias("high")))
    found = table.agg(F.array(*[F.struct(x["low"].cast("long"), x["high"].cast("long")) for x in limits])).first()[0]
    bounds = {field.name: tuple(pair) for field, pair in zip(ranged, found)}
    rules = []
    for field in table.schema.fields:
        name = field.name
        rules += [R.column_exists(name), R.column_type(name, type_name(field.dataType))]
        rules += [R.not_null(name)] if holds[R.NOT_NULL, name] else []
        rules += [R.unique(name)] if holds[R.UNIQUE, name] else []
        low, high = bounds.get(name, (None, None))
        if low is not None:
            is_time = isinstance(field.dataType, T.TimestampType)
            rules.append(R.between(name, *map(_utc_text, (low, high)) if is_time else (low, high)))
    return rules


def _utc_text(micros: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).isoformat(timespec="microseconds") + "Z"


def draft_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a suite that the feed satisfies, save it as a new version, and return its stored rules."""
    name = "usage_events_draft"
    path = table_path(data_dir, "usage_events")
    store = f"{job_folder(spark, 'drafted_suites', path)}/suites"
    save_suites(spark, store, {name: draft_rules(read_events(spark, path))})
    return load_stored_suites(spark.read.parquet(store))[0]
