"""Which columns of the event feed determine others, and how often that fails."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("company_id", "location_id", "user_id", "product_area", "event_action", "device_os")
#: Determining columns and the dependent one.
Candidate = tuple[tuple[str, ...], str]
#: Combinations that are looked at together when hopeless candidates are left out.
PART_ROWS = 200_000


def column_dependencies(table: DataFrame, columns: tuple[str, ...] = COLUMNS, max_error: float = 0.05) -> DataFrame:
    """Approximate dependencies of one column on one or two others.

    Returns ``determinants, dependent, row_count, error``. Equal rows of
    ``table`` count once. ``row_count`` are the rows without NULL whose
    determining values occur at least twice, and ``error`` the smallest share of
    them to remove so that the dependency always holds. A pair of determining
    columns is left out where one of them is enough.
    """
    spark = table.sparkSession
    combined = table.distinct().groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).persist()
    open_ = _possible(combined, columns, [
        (determinants, dependent)
        for size in (1, 2) for determinants in combinations(columns, size)
        for dependent in columns if dependent not in determinants
    ], max_error)
    # At most one row per candidate.
    listed: list[tuple[list[str], str, int, float]] = []
    for size in (1, 2):
        enough = {(determinants[0], dependent) for determinants, dependent, *_ in listed}
        tested = [c for c in open_ if len(c[0]) == size and not any((name, c[1]) in enough for name in c[0])]
        listed += [
            (list(tested[r.candidate][0]), tested[r.candidate][1], r.row_count, r.error)
            for r in (_errors(combined, tested).where(F.col("error") <= max_error).collect() if tested else [])
        ]
    combined.unpersist()
    return spark.createDataFrame(listed, "determinants array<string>, dependent string, row_count bigint, error double")


def _errors(combined: DataFrame, candidates: list[Candidate]) -> DataFrame:
    """``candidate, row_count, error`` from the counts of distinct value combinations, in one pass."""
    hashed = lambda names: F.struct(F.xxhash64(*names).alias("a"), F.xxhash64(F.lit(1), *names).alias("b"))
    tested = F.array(*(
        F.when(
            F.concat(*(F.col(name).cast("string") for name in (*determinants, dependent))).isNotNull(),
            F.struct(F.lit(number).alias("candidate"), hashed(determinants).alias("key"), hashed([dependent]).alias("value")),
        )
        for number, (determinants, dependent) in enumerate(candidates)
    ))
    counts = combined.select("n", F.explode(tested).alias("t")).where("t IS NOT NULL").groupBy("t.candidate", "t.key", "t.value").agg(F.sum("n").alias("n"))
    keys = counts.groupBy("candidate", "key").agg(F.sum("n").alias("total"), F.max("n").alias("most")).where("total > 1")
    return keys.groupBy("candidate").agg(
        F.sum("total").alias("row_count"), (F.sum(F.col("total") - F.col("most")) / F.sum("total")).alias("error")
    )


def _possible(combined: DataFrame, columns: tuple[str, ...], candidates: list[Candidate], max_error: float) -> list[Candidate]:
    """The candidates that can still have an error of at most ``max_error``.

    Exceptions within any part of the rows are exceptions in the whole, so their
    sum over separate parts is never more than the true number. Most candidates
    exceed the limit by that alone and need no exchange of their own. Parts hold
    neighbours in the column with the most values, where repeats are rarest.
    """
    distinct = combined.agg(*(F.approx_count_distinct(name).alias(name) for name in columns)).first().asDict()
    # Zero stands for NULL.
    marks = [F.when(F.col(name).isNotNull(), F.xxhash64(name)).otherwise(0).alias(name) for name in columns]
    dealt = combined.select(*marks, "n").repartition(max(columns, key=distinct.get)).sortWithinPartitions(max(columns, key=distinct.get))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in chain(batches, [None]):
            held += [] if batch is None else [batch]
            if held and (batch is None or sum(map(len, held)) >= PART_ROWS):
                yield _exceptions(pd.concat(held), candidates)
                held = []

    sums = dealt.mapInPandas(count, "candidate int, exceptions bigint, rows bigint").groupBy("candidate").agg(
        F.sum("exceptions").alias("exceptions"), F.sum("rows").alias("rows")
    )
    return [candidates[r.candidate] for r in sums.orderBy("candidate").collect() if r.exceptions <= max_error * r.rows]


def _exceptions(part: pd.DataFrame, candidates: list[Candidate]) -> pd.DataFrame:
    """Per candidate, the least number of exceptions among the part's combinations, and its rows without NULL."""
    weights = part["n"].to_numpy()
    known = {name: part[name].to_numpy() != 0 for name in part.columns}
    codes = {name: pd.factorize(part[name])[0].astype("int64") for name in part.columns}
    found = []
    for number, (determinants, dependent) in enumerate(candidates):
        used = np.logical_and.reduce([known[name] for name in (*determinants, dependent)])
        pairs = np.zeros(int(used.sum()), "int64")
        for name in (*determinants, dependent):
            pairs = pairs * len(part) + codes[name][used]
        values, counts = np.unique(pairs, return_counts=True)
        starts = np.flatnonzero(np.diff(values // len(part), prepend=-1))
        most = np.maximum.reduceat(counts, starts).sum() if len(starts) else 0
        found.append((number, len(pairs) - most, weights[used].sum()))
    return pd.DataFrame(found, columns=["candidate", "exceptions", "rows"])


# DuckDB statement over the stored feed that states what the report returns.
COLUMN_DEPENDENCIES_SQL = """
WITH rows AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM usage_events)
), cells AS (
  SELECT id, 1 AS at, 'company_id' AS name, CAST(company_id AS VARCHAR) AS v FROM rows
  UNION ALL SELECT id, 2, 'location_id', CAST(location_id AS VARCHAR) FROM rows
  UNION ALL SELECT id, 3, 'user_id', CAST(user_id AS VARCHAR) FROM rows
  UNION ALL SELECT id, 4, 'product_area', product_area FROM rows
  UNION ALL SELECT id, 5, 'event_action', event_action FROM rows
  UNION ALL SELECT id, 6, 'device_os', device_os FROM rows
), known AS (SELECT * FROM cells WHERE v IS NOT NULL),
keys AS (
  SELECT id, [name] AS determinants, [v] AS k FROM known
  UNION ALL SELECT a.id, [a.name, b.name], [a.v, b.v] FROM known a JOIN known b ON a.id = b.id AND a.at < b.at
), counts AS (
  SELECT determinants, name AS dependent, k, v, count(*) AS n
  FROM keys JOIN known USING (id) WHERE NOT list_contains(determinants, name) GROUP BY ALL
), groups AS (
  SELECT determinants, dependent, sum(n) AS total, max(n) AS most FROM counts GROUP BY determinants, dependent, k HAVING sum(n) > 1
), found AS (
  SELECT determinants, dependent, CAST(sum(total) AS BIGINT) AS row_count, sum(total - most) / sum(total) AS error
  FROM groups GROUP BY determinants, dependent HAVING sum(total - most) / sum(total) <= 0.05
)
SELECT * FROM found f WHERE len(determinants) = 1 OR NOT EXISTS (
  SELECT 1 FROM found g WHERE len(g.determinants) = 1 AND g.dependent = f.dependent AND list_contains(f.determinants, g.determinants[1]))
"""
