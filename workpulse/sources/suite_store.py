"""The suite store: saved rule suites as a table of JSON documents.

Saving appends a new version of each suite; the version with the latest
``saved_at`` is the current one, so a save replaces the earlier version of the
same name for every reader while the history stays in the table.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.operators.rules import Rule
from workpulse.plans.documents import parse_suite
from workpulse.plans.suites import rule_from_expectation, suite_document

# The parsing step runs in tasks and is shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORE_SCHEMA = T.StructType(
    [
        T.StructField("suite_name", T.StringType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

_RULE_COLUMNS = (
    "expectation_type string, columns array<string>, type_name string, row_count bigint, "
    "min_value string, max_value string, strict_min boolean, strict_max boolean"
)
_RULE_NAMES = [field.split()[0] for field in _RULE_COLUMNS.split(", ")]
_PARSED_SCHEMA = (
    "suite_name string, saved_at timestamp, reason string, "
    f"rules array<struct<{_RULE_COLUMNS}, definition string>>"
)


def save_suites(spark: SparkSession, store_path: str, suites: Mapping[str, Sequence[Rule]],
                saved_at: dt.datetime | None = None) -> None:
    """Append one new version of each suite to the store."""
    when = saved_at or dt.datetime.now(dt.timezone.utc)
    rows = [(name, when, suite_document(name, rules)) for name, rules in suites.items()]
    spark.createDataFrame(rows, STORE_SCHEMA).coalesce(1).write.mode("append").parquet(store_path)


def current_versions(suites: DataFrame) -> DataFrame:
    """The latest saved version of each exactly spelled suite name."""
    latest = F.max_by(F.struct("saved_at", "body"), "saved_at")
    return (
        suites.groupBy("suite_name")
        .agg(latest.alias("_v"))
        .select("suite_name", "_v.saved_at", "_v.body")
    )


def _parse(versions: DataFrame) -> DataFrame:
    """``suite_name, saved_at, reason, rules``: each document parsed once.

    ``reason`` tells why a version cannot be read and is NULL for the others.
    """
    kind = pa.list_(pa.struct([
        ("expectation_type", pa.string()), ("columns", pa.list_(pa.string())), ("type_name", pa.string()),
        ("row_count", pa.int64()), ("min_value", pa.string()), ("max_value", pa.string()),
        ("strict_min", pa.bool_()), ("strict_max", pa.bool_()), ("definition", pa.string()),
    ]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_suite(body) for body in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("suite_name"), batch.column("saved_at"),
                 pa.array([reason for reason, _ in found], pa.string()),
                 pa.array([rules for _, rules in found], kind)],
                ["suite_name", "saved_at", "reason", "rules"],
            )

    return versions.select("suite_name", "saved_at", "body").mapInArrow(run, _PARSED_SCHEMA)


def _rule_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per rule of each readable parsed version, in document order."""
    return (
        parsed.where(F.col("reason").isNull())
        .select(*keep, F.col("suite_name").alias("suite"), F.posexplode("rules").alias("_pos", "_rule"))
        .select(*keep, "suite", (F.col("_pos") + 1).cast("int").alias("rule_no"), "_rule.*")
    )


def load_stored_suites(suites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rule rows of every current suite version, and the current versions set aside.

    A current body that is not a complete JSON document with an ``expectations``
    list is quarantined (name, time and reason) and gives no rules; older
    versions never apply, even when the current one is broken.
    """
    current = _parse(current_versions(suites))
    quarantine = current.where(F.col("reason").isNotNull()).select("suite_name", "saved_at", "reason")
    return _rule_rows(current).select("suite", "rule_no", *_RULE_NAMES), quarantine


def suite_drift(suites: DataFrame) -> DataFrame:
    """Rules added, removed or changed between each suite's two latest readable versions.

    Rules found in both versions are set aside wherever they stand. The others
    are matched by type and columns, in document order. Versions that cannot be
    read are skipped, so a broken save never hides an edit. Columns: ``suite,
    rule_no, change, previous, current``, where ``previous`` and ``current`` are
    the rule as JSON (NULL when absent), ``change`` is 'added', 'removed' or
    'changed', and ``rule_no`` is the position in the current version, or in the
    previous one for a removed rule.
    """
    readable = _parse(suites).where(F.col("reason").isNull())
    newest = Window.partitionBy("suite_name").orderBy(F.col("saved_at").desc())
    ranked = readable.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= 2)
    with_two = ranked.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("suite_name")))
    rules = _rule_rows(with_two.where(F.col("_versions") == 2), "_rank").select(
        "_rank", "suite", "rule_no", "definition",
        F.to_json(F.struct("expectation_type", "columns")).alias("_key"),
    )
    repeat = F.row_number().over(Window.partitionBy("suite", "_rank", "definition").orderBy("rule_no"))
    in_both = F.count(F.lit(1)).over(Window.partitionBy("suite", "definition", "_repeat"))
    edited = rules.withColumn("_repeat", repeat).withColumn("_found", in_both).where(F.col("_found") == 1)
    turn = F.row_number().over(Window.partitionBy("suite", "_rank", "_key").orderBy("rule_no"))
    side = lambda rank: F.max(F.when(F.col("_rank") == rank, F.struct("rule_no", "definition")))
    matched = edited.withColumn("_turn", turn).groupBy("suite", "_key", "_turn").agg(
        side(1).alias("_current"), side(2).alias("_previous")
    )
    change = (
        F.when(F.col("_previous").isNull(), F.lit("added"))
        .when(F.col("_current").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return matched.select(
        "suite", F.coalesce("_current.rule_no", "_previous.rule_no").alias("rule_no"), change.alias("change"),
        F.col("_previous.definition").alias("previous"), F.col("_current.definition").alias("current"),
    )


def readable_suites(suites: DataFrame, names: Sequence[str]) -> dict[str, list[Rule]]:
    """The current rules of those of the named suites that exist and can be read, in document order.

    Rule definitions are a few rows per suite; they are brought to the driver
    because they decide the plan that evaluates them.
    """
    current = _parse(current_versions(suites.where(F.col("suite_name").isin(list(names)))))
    rows = current.where(F.col("reason").isNull()).select("suite_name", "rules.definition").collect()
    return {row["suite_name"]: [rule_from_expectation(text) for text in row["definition"]] for row in rows}


def stored_rules(suites: DataFrame, names: Sequence[str]) -> dict[str, list[Rule]]:
    """Like ``readable_suites``, with no rules for a suite that is missing or cannot be read."""
    return {name: [] for name in names} | readable_suites(suites, names)


# DuckDB statement over the stored suites that states what the loader returns.
LOAD_STORED_SUITES_SQL = r"""
WITH current AS (
  SELECT suite_name, arg_max(body, saved_at) AS body FROM rule_suites GROUP BY suite_name
), readable AS (
  SELECT suite_name, body FROM current
  WHERE json_valid(body) AND json_type(body, '$.expectations') = 'ARRAY'
), rules AS (
  SELECT suite_name, unnest(range(CAST(json_array_length(body, '$.expectations') AS BIGINT))) AS i,
         body
  FROM readable
)
SELECT suite_name AS suite,
       CAST(i + 1 AS INTEGER) AS rule_no,
       json_extract_string(body, '$.expectations[' || i || '].expectation_type') AS expectation_type,
       CASE WHEN json_extract(body, '$.expectations[' || i || '].kwargs.column') IS NOT NULL
                 AND json_type(body, '$.expectations[' || i || '].kwargs.column') <> 'NULL'
            THEN [json_extract_string(body, '$.expectations[' || i || '].kwargs.column')]
            ELSE CAST(json_extract(body, '$.expectations[' || i || '].kwargs.column_list') AS VARCHAR[])
       END AS columns,
       json_extract_string(body, '$.expectations[' || i || '].kwargs.type_') AS type_name,
       CAST(json_extract(body, '$.expectations[' || i || '].kwargs.value') AS BIGINT) AS row_count,
       json_extract_string(body, '$.expectations[' || i || '].kwargs.min_value') AS min_value,
       json_extract_string(body, '$.expectations[' || i || '].kwargs.max_value') AS max_value,
       coalesce(CAST(json_extract(body, '$.expectations[' || i || '].kwargs.strict_min') AS BOOLEAN), false)
           AS strict_min,
       coalesce(CAST(json_extract(body, '$.expectations[' || i || '].kwargs.strict_max') AS BOOLEAN), false)
           AS strict_max
FROM rules
"""
