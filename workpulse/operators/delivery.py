"""How the feed's daily deliveries change: drift of their values and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import utc_date

#: Text columns whose values are compared, and days of the baseline before each day.
DRIFT_COLUMNS = ("product_area", "event_action", "device_os")
BASELINE_DAYS = 7
#: Size of the delay sketches, and ranks at which two of them are compared. Together the error stays under 0.01.
SKETCH_K, RANKS = 2000, 400


def delivery_drift(events: DataFrame) -> DataFrame:
    """Compare each day's delivery with the seven days before it.

    Returns ``day, measure, event_count, drift`` for every day with rows and a
    baseline. Drift is 0 for equal distributions and 1 for disjoint ones: half the
    summed differences of the values' shares for text columns, NULL being a value,
    and the largest difference of cumulative shares for ``delivery_delay``. Text
    shares are exact; delays are compared in mergeable quantile sketches, one per day.
    """
    received = events.withColumn("day", utc_date("received_at"))
    rows_per_day = received.groupBy("day").agg(F.count(F.lit(1)).alias("own_rows"))
    days = _with_baseline(rows_per_day, ["day"]).agg(
        F.sum("own.own_rows").alias("event_count"), F.sum("earlier.own_rows").alias("baseline_rows")
    ).where("event_count IS NOT NULL AND baseline_rows IS NOT NULL")

    values = received.select("day", F.explode(F.array(
        *(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in DRIFT_COLUMNS)
    )).alias("v")).groupBy("day", "v.measure", "v.value").agg(F.count(F.lit(1)).alias("n"))
    shares = _with_baseline(values, ["day", "measure", "value"]).agg(
        F.coalesce(F.sum("own.n"), F.lit(0)).alias("own"), F.coalesce(F.sum("earlier.n"), F.lit(0)).alias("earlier")
    )
    # One row per day, so Spark may broadcast the days.
    difference = F.abs(F.col("own") / F.col("event_count") - F.col("earlier") / F.col("baseline_rows"))
    texts = shares.join(days, "day").groupBy("day", "measure", "event_count").agg((F.sum(difference) / 2).alias("drift"))

    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    sketches = received.where(F.col("created_at").isNotNull()).groupBy("day").agg(
        F.kll_sketch_agg_bigint(delay, SKETCH_K).alias("sketch")
    )
    both = _with_baseline(sketches, ["day"]).agg(
        F.max("own.sketch").alias("own"), F.kll_merge_agg_bigint("earlier.sketch", SKETCH_K).alias("earlier"),
        F.count("earlier.sketch").alias("n"),
    ).where("own IS NOT NULL AND n > 0")
    # Each sketch gives as many delays as there are ranks, each standing for an equal share of its rows.
    ranks = F.array(*(F.lit((i + 0.5) / RANKS) for i in range(RANKS)))
    points = both.select("day", F.explode(F.kll_sketch_get_quantile_bigint("own", ranks)).alias("delay"), F.lit(1).alias("share")).union(
        both.select("day", F.explode(F.kll_sketch_get_quantile_bigint("earlier", ranks)), F.lit(-1))
    )
    up_to = Window.partitionBy("day").orderBy("delay").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = points.select("day", F.abs(F.sum("share").over(up_to)).alias("apart"))
    delays = steps.groupBy("day").agg((F.max("apart") / RANKS).alias("drift"))
    measured = days.join(delays, "day", "left").select("day", F.lit("delivery_delay").alias("measure"), "event_count", "drift")
    return texts.select("day", "measure", "event_count", "drift").union(measured)


def _with_baseline(daily: DataFrame, keys: list[str]) -> GroupedData:
    """Groups by ``keys`` in which a row is ``own`` on its day and ``earlier`` on the days it is a baseline for."""
    others = [name for name in daily.columns if name not in keys]
    row = F.struct(*others)
    ahead = daily.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
    return ahead.select(
        F.date_add("day", F.col("ahead")).alias("day"), *keys[1:],
        F.when(F.col("ahead") == 0, row).alias("own"), F.when(F.col("ahead") > 0, row).alias("earlier"),
    ).groupBy(*keys)


# DuckDB statement over the stored feed that states what the report returns.
DELIVERY_DRIFT_SQL = """
WITH feed AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM usage_events
), daily AS (SELECT day, count(*) AS n FROM feed GROUP BY day),
days AS (
  SELECT a.day, any_value(a.n) AS event_count, sum(b.n) AS baseline_rows
  FROM daily a JOIN daily b ON a.day - b.day BETWEEN 1 AND 7 GROUP BY a.day
), texts AS (
  SELECT day, 'product_area' AS measure, product_area AS v, count(*) AS n FROM feed GROUP BY ALL
  UNION ALL SELECT day, 'event_action', event_action, count(*) FROM feed GROUP BY ALL
  UNION ALL SELECT day, 'device_os', device_os, count(*) FROM feed GROUP BY ALL
), both_sides AS (
  SELECT d.day, measure, v, event_count, baseline_rows,
         coalesce(sum(n) FILTER (WHERE t.day = d.day), 0) AS own, coalesce(sum(n) FILTER (WHERE t.day < d.day), 0) AS earlier
  FROM days d JOIN texts t ON d.day - t.day BETWEEN 0 AND 7 GROUP BY ALL
), delays AS (
  SELECT d.day, epoch_us(received_at) - epoch_us(created_at) AS delay, CAST(f.day = d.day AS INT) AS own
  FROM days d JOIN feed f ON d.day - f.day BETWEEN 0 AND 7 WHERE created_at IS NOT NULL
), steps AS (
  SELECT day, sum(own) OVER w / sum(own) OVER (PARTITION BY day) AS a,
         sum(1 - own) OVER w / sum(1 - own) OVER (PARTITION BY day) AS b
  FROM delays WINDOW w AS (PARTITION BY day ORDER BY delay)
)
SELECT day, measure, any_value(event_count) AS event_count, sum(abs(own / event_count - earlier / baseline_rows)) / 2 AS drift
FROM both_sides GROUP BY day, measure
UNION ALL
SELECT day, 'delivery_delay', event_count, (SELECT max(abs(a - b)) FROM steps s WHERE s.day = d.day) FROM days d
"""
