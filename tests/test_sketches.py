"""Approximate busiest locations against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workpulse.operators.sketches import top_approx


def _check_guarantees(df, column, n, eps, approx_rows):
    exact = {r[0]: r[1] for r in df.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c = ranked[min(n, len(ranked)) - 1]
    returned = {r[0]: r[1] for r in approx_rows}
    assert len(approx_rows) == min(n, len(exact))
    assert len(returned) == len(approx_rows)
    for key, estimate in returned.items():
        assert exact[key] - eps * total <= estimate <= exact[key]
        assert exact[key] >= c - 2 * eps * total
    for key, count in exact.items():
        if count >= c + 2 * eps * total:
            assert key in returned


def test_top_locations_approx_guarantees(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/usage_events.parquet")
    rows = top_approx(events, "location_id", 20, 0.001).collect()
    _check_guarantees(events, "location_id", 20, 0.001, rows)


@pytest.mark.parametrize("eps", [0.2, 0.05, 0.01])
def test_heavy_hitters_on_skewed_data(spark, eps):
    # One key holds a third of the rows and the rest is a long tail, spread over many partitions.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7))
        .otherwise((F.col("id") * 7919 % 4000) % (F.col("id") % 50 + 1) + 100)
        .alias("k")
    ).repartition(17)
    rows = top_approx(df, "k", 10, eps).collect()
    _check_guarantees(df, "k", 10, eps, rows)
    assert rows[0][0] == 7


def test_heavy_hitters_when_keys_are_few(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert [tuple(r) for r in top_approx(df, "k", 5, 0.1).collect()] == [(1, 2), (2, 1)]
