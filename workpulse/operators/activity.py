"""Accounts whose use of the product breaks off: unusual days, and the risk of lapsing."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.functions.dates import MICROS_PER_DAY, utc_date

#: Earlier weeks that tell what is usual on a weekday.
USUAL_WEEKS = 8


def unusual_activity_days(events: DataFrame, tolerance: float = 4.0) -> DataFrame:
    """Days on which an account sent far fewer or more events than is usual on that weekday.

    Returns ``company_id, day, event_count, usual_count``. What is usual is the
    median of the eight same weekdays before; a day is unusual when it is more than
    ``tolerance`` times the square root of that median plus one away. Each
    account has a count, possibly 0, for every day from its first received event
    to the day before the feed's last. Days with less history are not judged.
    """
    feed_end = events.agg(utc_date(F.max("received_at")).alias("feed_end"))
    counts = events.where(F.col("company_id").isNotNull()).groupBy("company_id", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row holds the feed's end.
    known = counts.groupBy("company_id").agg(F.min("day").alias("first_day")).join(F.broadcast(feed_end), F.col("first_day") < F.col("feed_end"))
    every_day = known.select(
        "company_id", F.explode(F.sequence("first_day", F.date_sub("feed_end", 1))).alias("day"), F.lit(0).cast("long").alias("n")
    )
    last_day = F.broadcast(feed_end)
    daily = every_day.union(counts.join(last_day, F.col("day") < F.col("feed_end")).select("company_id", "day", "n")).groupBy(
        "company_id", "day"
    ).agg(F.sum("n").alias("event_count"))
    before = Window.partitionBy("company_id", F.dayofweek("day")).orderBy("day").rowsBetween(-USUAL_WEEKS, -1)
    judged = daily.withColumn("history", F.array_sort(F.collect_list("event_count").over(before)))
    middle = USUAL_WEEKS // 2
    usual = (F.get("history", F.lit(middle - 1)) + F.get("history", F.lit(middle))) / 2
    return (
        judged.where(F.size("history") == USUAL_WEEKS)
        .select("company_id", "day", "event_count", usual.alias("usual_count"))
        .where(F.abs(F.col("event_count") - F.col("usual_count")) > tolerance * F.sqrt(F.col("usual_count") + 1))
    )


def _account_features(events: DataFrame, cutoff: int, days: int) -> DataFrame:
    """Per account active in the ``days`` before ``cutoff`` (in microseconds): its activity up to then, and whether it lapsed after."""
    at = F.unix_micros("received_at")
    span = days * MICROS_PER_DAY
    past = at <= cutoff
    totals = events.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count_if(past).alias("events"), F.count_if(past & (at > cutoff - span)).alias("recent"),
        F.count_if((at > cutoff) & (at <= cutoff + span)).alias("later"),
    )
    return totals.where(F.col("recent") > 0).select(
        "company_id", *(F.log1p(name).alias(name) for name in ("events", "recent")), (F.col("later") == 0).alias("lapsed"),
    )


def account_lapse_risk(events: DataFrame, days: int = 30) -> DataFrame:
    """How likely each active account was to stop within ``days`` days, and whether it did.

    Returns ``company_id, lapse_risk, lapsed`` for accounts with an event received
    in the ``days`` before the cutoff, which lies ``days`` before the feed's last
    arrival. The model is a logistic regression on an account's events in
    all and of late. It is fitted one period earlier, on who lapsed before the
    cutoff, so nothing after the cutoff shapes it. Where that period shows no
    lapse, or nothing else, fewer events mean a higher risk.
    """
    feed_end = events.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    cutoff = feed_end - days * MICROS_PER_DAY
    names = ["events", "recent"]
    scored = _account_features(events, cutoff, days)
    known = _account_features(events.where(F.unix_micros("received_at") <= cutoff), cutoff - days * MICROS_PER_DAY, days)
    fitted = VectorAssembler(inputCols=names, outputCol="features").transform(known.withColumn("label", F.col("lapsed").cast("double")))
    lapsed, kept = fitted.agg(F.count_if("lapsed"), F.count_if(~F.col("lapsed"))).first()
    if not lapsed or not kept:
        return scored.select("company_id", (1 / (1 + F.col("events"))).alias("lapse_risk"), "lapsed")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(fitted)
    # The fitted formula as an expression: the model itself holds its session, which cannot always be sent to tasks.
    score = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray()):
        score += F.lit(float(weight)) * F.col(name)
    # Sums of doubles depend on their order in the last digits.
    return scored.select("company_id", F.round(1 / (1 + F.exp(-score)), 9).alias("lapse_risk"), "lapsed")


# DuckDB statement over the stored feed that states what the report returns.
UNUSUAL_ACTIVITY_DAYS_SQL = """
WITH feed AS (
  SELECT company_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM usage_events
), feed_end AS (SELECT max(day) AS last FROM feed),
days AS (
  SELECT company_id, CAST(unnest(generate_series(min(day), last - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM feed, feed_end WHERE company_id IS NOT NULL GROUP BY company_id, last
), counts AS (
  SELECT company_id, day, count(f.day) AS n
  FROM days LEFT JOIN (SELECT company_id, day FROM feed) f USING (company_id, day) GROUP BY company_id, day
), judged AS (
  SELECT a.company_id, a.day, any_value(a.n) AS event_count, median(b.n) AS usual_count
  FROM counts a JOIN counts b ON a.company_id = b.company_id AND a.day - b.day BETWEEN 7 AND 56 AND (a.day - b.day) % 7 = 0
  GROUP BY a.company_id, a.day HAVING count(*) = 8
)
SELECT company_id, day, event_count, CAST(usual_count AS DOUBLE) AS usual_count FROM judged
WHERE abs(event_count - usual_count) > 4 * sqrt(usual_count + 1)
"""
