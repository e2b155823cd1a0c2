"""Connected components of a graph of document links, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Each pass first ties the larger neighbours of every node to its smallest
    neighbour, then ties the smaller ones together, until nothing changes. Only
    minima are aggregated per node, never lists of neighbours, so a node with
    very many links needs no task of its own. The links of each pass are
    written to shared storage. No links give no rows.
    """
    edges = _pairs(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("smallest"))
        large = _pairs(
            both.join(smallest, "high")
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("high", "smallest").alias("low"))
        )
        large = stored(large, "links")
        smallest = large.groupBy("high").agg(F.min("low").alias("smallest"))
        small = large.join(smallest, "high").select(F.explode(
            F.array(F.struct("high", F.col("smallest").alias("low")), F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))
        ).alias("link")).select("link.*")
        edges = stored(_pairs(small), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots).distinct()


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") > F.col("low")).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum of an edge table."""
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("high", "low")), F.lit(0))).first()
    return row[0], row[1]
