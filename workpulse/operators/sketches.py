"""Approximate answers with stated error bounds, for feeds too large to count exactly.

``distinct_estimates`` uses Spark's DataSketches HLL aggregate: one pass, one
compact sketch per task (32 KiB at the default size), merged without a shuffle
of values. Its relative standard error is about 1.04 / sqrt(2^lg_k).

``top_approx`` keeps a Misra-Gries summary of at most ``k = ceil(1/eps)``
counters per partition (computed with pandas inside each task), merges the
summaries with one small shuffle of at most k rows per partition, and prunes
the merged counters once more. Every prune subtracts some t from at least k+1
counters, so the total subtracted over all prunes is at most N/(k+1) <= eps*N,
which bounds how far any estimate lies below the true count (Agarwal et al.,
"Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workpulse.operators.reports import check_row_limit

# The per-partition pandas code below is shipped with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sketch size as log2 of its registers: a standard error of about 0.4%, so a
# 2% bound holds at five standard errors.
DISTINCT_LG_K = 16


def distinct_estimates(df: DataFrame, columns: Sequence[str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per column: non-NULL values, an estimate of distinct non-NULL values, and
    whether the column looks unique (estimate equals the number of values)."""
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.count(c).alias("element_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint").alias("distinct_estimate"),
        )
        for c in columns
    ]
    return (
        df.agg(F.array(*rows).alias("_r"))
        .select(F.inline("_r"))
        .withColumn("likely_unique", F.col("distinct_estimate") == F.col("element_count"))
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counters, each lowered by the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    return ordered.iloc[:k] - cut


def _summarise(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            local = batch["key"].value_counts()
            counts = local if counts.empty else counts.add(local, fill_value=0).astype("int64")
            # Bound memory to a few multiples of k however many keys a partition holds.
            if len(counts) > 4 * k:
                counts = _prune(counts, k)
        if not counts.empty:
            counts = _prune(counts, k)
            yield pd.DataFrame({"key": counts.index.to_numpy(), "c": counts.to_numpy()})
    return summarise


def top_approx(df: DataFrame, column: str, n: int = 20, eps: float = 0.001,
               name: str = "total_count") -> DataFrame:
    """About the ``n`` most frequent non-NULL values of ``column`` with count estimates.

    Each estimate is at most ``eps`` times the number of non-NULL rows below the
    true count, and never above it. Returns ``min(n, distinct values)`` rows,
    ranked by estimate descending, then by value ascending.
    """
    check_row_limit(n)
    if not 0 < eps < 1:
        raise ValueError("eps must lie between 0 and 1")
    k = max(n, math.ceil(1 / eps))
    key_type = df.schema[column].dataType.simpleString()
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias("key"))
    partial = keys.mapInPandas(_summarise(k), f"key {key_type}, c bigint")
    merged = partial.groupBy("key").agg(F.sum("c").alias("c"))
    # The k+1 largest merged counters are all the final prune needs.
    head = merged.orderBy(F.col("c").desc(), F.col("key").asc()).limit(k + 1)
    everything = Window.partitionBy()
    cut = F.when(F.count(F.lit(1)).over(everything) > k, F.min("c").over(everything)).otherwise(0)
    estimated = head.select("key", F.greatest(F.col("c") - cut, F.lit(0)).alias(name))
    return (
        estimated.orderBy(F.col(name).desc(), F.col("key").asc())
        .limit(n)
        .select(F.col("key").alias(column), F.col(name).cast("bigint").alias(name))
    )


def top_locations_approx(events: DataFrame, n: int = 20, eps: float = 0.001) -> DataFrame:
    """Approximate busiest locations: estimates within ``eps`` x (rows with a location)."""
    return top_approx(events, "location_id", n, eps)
