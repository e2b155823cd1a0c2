"""Close events, action paths, account segments and the jobs over the whole history."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import product

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, events_frame, spark_rows, utc
from workpulse.operators import action_paths, close_events, reports
from workpulse.plans import history
from workpulse.schema import EVENT_SCHEMA


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Made-up events of a few users, so close together that most have partners, and DuckDB over the same rows."""
    draw, start = random.Random(5), utc("2024-01-01 23:30:00")
    pick = lambda *values: draw.choice(values)
    rows = []
    for _ in range(1500):
        at = start + dt.timedelta(seconds=30 * draw.randrange(240))
        rows.append((
            pick(1, 1, None), pick(1, 2, 3, None), pick(1, 2, 3, None), pick(at, at, at, None), pick("a", "A", "", None),
            pick("view", "edit", None), pick("ios", " iOS ", "web", " ", None), start + dt.timedelta(minutes=draw.randrange(300)),
        ))
    path = str(tmp_path_factory.mktemp("dense") / "events")
    spark.createDataFrame(rows + rows[:50], EVENT_SCHEMA).write.parquet(path)
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW usage_events AS SELECT * FROM '{path}/*.parquet'")
    return spark.read.parquet(path), duck


def test_close_events_match_duckdb(dense):
    events, duck = dense
    assert close_events.near_repeat_events(events).count() > 50
    assert_same(close_events.near_repeat_events(events), duck, close_events.NEAR_REPEAT_EVENTS_SQL)
    assert_same(close_events.shared_logins(events), duck, close_events.SHARED_LOGINS_SQL)


def test_close_events_at_their_limit(spark):
    at = lambda when, place, device: (1, place, 7, f"2024-01-01 {when}", "a", "view", device)
    rows = [at("10:00:00", 1, "ios"), at("10:05:00", 1, None), at("10:10:01", 1, "ios"), at("10:15:01", 2, "web")]
    feed = events_frame(spark, rows)
    repeats = close_events.near_repeat_events(feed).collect()
    assert [(r.created_at.minute, r.first_received_at.minute) for r in repeats] == [(5, 1)]
    assert [tuple(r) for r in close_events.shared_logins(feed).collect()] == [(7, 1, 2, 1)]
    with pytest.raises(ValueError):
        close_events.shared_logins(feed, minutes=7)


def test_lone_events_take_no_part_in_the_search_for_repeats(spark):
    times = ("2024-01-01 10:00:00", "2024-01-01 10:05:00", "2024-01-01 12:00:00", "2024-01-01 23:58:00", "2024-01-02 00:01:00")
    feed = events_frame(spark, [(1, 1, 7, at, "a", "view", "ios") for at in times])
    left = close_events._with_neighbour(feed, 300_000_000)
    assert left.columns == feed.columns
    assert sorted((r.created_at.hour, r.created_at.minute) for r in left.collect()) == [(0, 1), (10, 0), (10, 5), (23, 58)]
    assert close_events.near_repeat_events(feed).count() == 2


def test_action_paths_match_a_direct_count(spark):
    draw, rows, sessions = random.Random(8), [], 0
    want = Counter()
    for user in range(120):
        steps = defaultdict(set)
        for _ in range(draw.randint(1, 7)):
            minute, action = draw.randrange(0, 30, 3), draw.choice(("view", "edit", "View", "sign", None))
            rows.append((1, 1, user, f"2024-01-01 10:{minute:02}:00", "a", action, "ios"))
            if action:
                steps[minute].add(action)
        order = [steps[minute] for minute in sorted(steps)]
        if len(order) < 2:
            continue
        sessions += 1
        for length in (2, 3, 4):
            for path in product(("view", "edit", "View", "sign"), repeat=length):
                left = list(path)
                for actions in order:
                    if left and left[0] in actions:
                        left.pop(0)
                want[path] += not left
    feed = events_frame(spark, rows + rows[:20])
    for share in (0.01, 10 / sessions):
        got = {tuple(r.path): (r.session_count, r.session_share) for r in action_paths.frequent_action_paths(feed, share).collect()}
        assert got == {path: (n, n / sessions) for path, n in want.items() if n / sessions >= share and n}
    assert action_paths.frequent_action_paths(feed.limit(0)).count() == 0


def lowest_cost(profiles: np.ndarray, k: int, runs: int = 10) -> float:
    draw, costs = np.random.default_rng(4), []
    for _ in range(runs):
        centres, cost = profiles[draw.choice(len(profiles), k, replace=False)], np.inf
        while True:
            distance = ((profiles[:, None] - centres) ** 2).sum(axis=2)
            if distance.min(axis=1).sum() >= cost:
                break
            cost, own = distance.min(axis=1).sum(), distance.argmin(axis=1)
            centres = np.array([profiles[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
        costs.append(cost)
    return min(costs)


@pytest.mark.parametrize("size", ["mid", "odd"])
def test_history_jobs_match_duckdb(spark, request, size):
    folder, duck = request.getfixturevalue(f"{size}_dir"), request.getfixturevalue(f"duck_{size}")
    assert_same(history.usage_summary_job(spark, folder), duck, history.USAGE_SUMMARY_SQL)
    assert_same(history.forget_inactive_users_job(spark, folder), duck, history.FORGET_INACTIVE_USERS_SQL)


def test_an_id_in_several_batches_counts_once(monkeypatch):
    monkeypatch.setattr(history, "PART_ROWS", 2)
    rows = [("company_id", True, 1, 0, 5, "a", "ios")] * 3 + [("user_id", False, 4, 2, 5, "a", "")] + [("user_id", True, 3, 1, 5, "a", "ios"), ("user_id", True, 3, 1, 6, "a", "ios")] * 2
    frame = pd.DataFrame(rows, columns=["kind", "known", "id", "n", "month", "product_area", "device_os"])
    parts = pd.concat(history._breakdown_counts(frame[i:i + 1] for i in range(len(frame))))
    sums = parts.groupby(["breakdown", "month", "product_area", "device_os"])[["event_count", "account_count", "user_count"]].sum()
    assert tuple(sums.loc[("", history.NO_MONTH, "", "")]) == (6, 1, 1)
    assert tuple(sums.loc[("month", 5, "", "")]) == (4, 1, 1) and tuple(sums.loc[("month,device_os", 6, "", "ios")]) == (2, 0, 1)


def test_forgetting_users_changes_no_report_and_no_second_time(spark):
    feed = events_frame(spark, [(1, 1, user, f"2024-{when}", "timesheets", "view", "ios") for user, when in (
        (1, "01-01 00:00:00"), (1, "04-30 00:00:00"), (2, "01-31 00:00:00"), (3, "01-30 23:59:59"), (3, "01-30 23:59:59"), (None, "01-01 00:00:00"))])
    once = history.without_inactive(feed, history.active_users(feed))
    # Exactly 90 days is still active; a second more is not.
    assert Counter(r.user_id for r in once.collect()) == {1: 2, 2: 1, None: 3}
    assert spark_rows(history.without_inactive(once, history.active_users(once))) == spark_rows(once)
    for report in (reports.top_locations, reports.first_week_activity, reports.events_by_location_device):
        assert spark_rows(report(once)) == spark_rows(report(feed))
    exported = feed.select(F.col("user_id").cast("long").alias("USER_ID"), "created_at")
    assert history.without_inactive(exported, history.active_users(feed), "USER_ID").schema["USER_ID"].dataType.simpleString() == "bigint"
