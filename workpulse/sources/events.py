"""Event feed scans and the SQL view over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event feed from Parquet with the schema stored in its files.

    No schema is supplied, so the stored types, NULLs, repeated rows and any
    extra columns come through unchanged. The path may be a file, a folder or
    any URI Spark's Hadoop file systems understand (``s3a://``, ``hdfs://``).
    Column pruning and filter pushdown happen later, when a report is planned.
    """
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str = "T") -> DataFrame:
    """Name a DataFrame for SQL in this session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df


# Per-action event counts over the view, the SQL form of a grouped count.
ACTIONS_OVER_VIEW_SQL = "SELECT event_action, COUNT(*) AS n FROM T GROUP BY event_action"


def run_sql(spark: SparkSession, events: DataFrame, statement: str = ACTIONS_OVER_VIEW_SQL,
            view: str = "T") -> DataFrame:
    """Register the feed under ``view`` and run a SQL statement over it."""
    register_view(events, view)
    return spark.sql(statement)


# The same statement for DuckDB over the stored table.
ACTIONS_OVER_VIEW_ORACLE_SQL = (
    "SELECT event_action, COUNT(*) AS n FROM usage_events GROUP BY event_action"
)
