"""Sequences of actions that users often take within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.operators.time_clock import with_session


def session_steps(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``sequence`` of each session with actions at two or more times: per time, in order, the set of its actions.

    Events without an action take part in forming sessions, but not in the sequence.
    """
    instants = (
        events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id", "created_at")
        .agg(F.collect_set("event_action").alias("actions"))
    )
    steps = F.sort_array(F.collect_list(F.struct("created_at", "actions")))
    return (
        with_session(instants, gap_minutes)
        .where(F.size("actions") > 0)
        .groupBy("user_id", "_session")
        .agg(steps.alias("steps"))
        .where(F.size("steps") > 1)
        .select(F.col("steps.actions").alias("sequence"))
    )


def frequent_action_paths(events: DataFrame, least_share: float = 0.01, longest: int = 4) -> DataFrame:
    """Paths of two to ``longest`` actions that at least ``least_share`` of the sessions contain.

    Returns ``path, session_count, session_share``. A session contains a path
    if it has these actions in this order, each later than the one before; other
    events may lie between them. Spark's PrefixSpan extends frequent paths only,
    so rare combinations are never counted. A feed without sessions has no paths.
    """
    sequences = session_steps(events).persist()
    sessions = sequences.count()
    # A little less than asked, as the product with the count is rounded up; the exact share decides below.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(sequences)
    # Actions of one moment would be a set of several; a path has one action at a time.
    single = F.forall("sequence", lambda step: F.size(step) == 1) & (F.size("sequence") > 1)
    share = F.col("freq") / F.lit(max(sessions, 1))
    return found.where(single & (share >= least_share)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("session_count"), share.alias("session_share")
    )
