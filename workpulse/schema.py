"""Column names and types of the event feed and of the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns every event feed must carry, with their Spark types.
INPUT_COLUMN_TYPES: tuple[tuple[str, str], ...] = (
    ("COMPANY_ID", "IntegerType"),
    ("LOCATION_ID", "IntegerType"),
    ("USER_ID", "IntegerType"),
    ("CREATED_AT", "TimestampType"),
    ("PRODUCT_AREA", "StringType"),
    ("EVENT_ACTION", "StringType"),
    ("DEVICE_OS", "StringType"),
)

EVENT_COLUMNS: tuple[str, ...] = (
    "company_id",
    "location_id",
    "user_id",
    "created_at",
    "product_area",
    "event_action",
    "device_os",
    "received_at",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.IntegerType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("product_area", T.StringType()),
        T.StructField("event_action", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One row per evaluated data-quality rule.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
        T.StructField("observed", T.StringType()),
    ]
)

RESULT_COLUMNS: tuple[str, ...] = tuple(f.name for f in RESULT_SCHEMA.fields)


def type_name(data_type: T.DataType) -> str:
    """Spark's class name for a data type, such as ``IntegerType``."""
    return type(data_type).__name__
