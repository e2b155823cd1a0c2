"""Bringing the legacy event export into the event feed's schema.

The export has 64-bit ids, locations as text and event times as text in
several forms. Conforming is a single projection per row, so it scales with the
scan; rows whose event time cannot be read go to a quarantine table unchanged,
with the reason, instead of being silently dropped or guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.functions.dates import parse_utc_text
from workpulse.functions.values import parse_int_text

LEGACY_COLUMNS: tuple[str, ...] = (
    "COMPANY_ID", "LOCATION_ID", "USER_ID", "CREATED_AT",
    "PRODUCT_AREA", "EVENT_ACTION", "DEVICE_OS", "EXPORT_BATCH",
)

CONFORMED_COLUMNS: tuple[str, ...] = (
    "company_id", "location_id", "user_id", "created_at",
    "product_area", "event_action", "device_os", "export_batch",
)


def _tag(legacy: DataFrame) -> DataFrame:
    created = parse_utc_text("CREATED_AT")
    company = F.col("COMPANY_ID").try_cast("int")
    user = F.col("USER_ID").try_cast("int")
    reason = (
        F.when(F.col("CREATED_AT").isNotNull() & created.isNull(),
               F.lit("unreadable CREATED_AT"))
        .when(F.col("COMPANY_ID").isNotNull() & company.isNull(),
              F.lit("COMPANY_ID outside the int range"))
        .when(F.col("USER_ID").isNotNull() & user.isNull(),
              F.lit("USER_ID outside the int range"))
    )
    tagged = legacy.select(
        *[F.col(c) for c in LEGACY_COLUMNS],
        company.alias("_company_id"),
        parse_int_text("LOCATION_ID").alias("_location_id"),
        user.alias("_user_id"),
        created.alias("_created_at"),
        reason.alias("_reason"),
    )
    # Catalyst would push the filter on _reason below this projection and parse
    # every time twice (once to filter, once to project). A filter on generated
    # columns cannot move below a Generate, so the parse runs once per row.
    return tagged.select(F.inline(F.array(F.struct(*tagged.columns))))


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Readable legacy rows in the event feed's schema, repeated rows kept.

    Ids become int, the location follows ``parse_int_text`` (unreadable text is
    NULL), the event time becomes a UTC timestamp, text columns are copied
    unchanged and ``EXPORT_BATCH`` becomes ``export_batch``.
    """
    return _tag(legacy).where(F.col("_reason").isNull()).select(
        F.col("_company_id").alias("company_id"),
        F.col("_location_id").alias("location_id"),
        F.col("_user_id").alias("user_id"),
        F.col("_created_at").alias("created_at"),
        F.col("PRODUCT_AREA").alias("product_area"),
        F.col("EVENT_ACTION").alias("event_action"),
        F.col("DEVICE_OS").alias("device_os"),
        F.col("EXPORT_BATCH").alias("export_batch"),
    )


def quarantined_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows that cannot be conformed, unchanged, with the reason."""
    return _tag(legacy).where(F.col("_reason").isNotNull()).select(
        *[F.col(c) for c in LEGACY_COLUMNS], F.col("_reason").alias("reason")
    )


# DuckDB statement over the stored export that states what conforming returns.
LEGACY_CONFORM_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE
      WHEN regexp_matches(CREATED_AT, '^[0-9]{1,15}$')
        THEN make_timestamp(CAST(CREATED_AT AS BIGINT) * 1000)
      WHEN regexp_matches(CREATED_AT,
             '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
        THEN CAST(try_strptime(
               regexp_replace(regexp_replace(replace(CREATED_AT, 'T', ' '), 'Z$', ''),
                              '^([^+]*[0-9:.]{8,})$', '\1+00:00'),
               ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS ts
  FROM legacy_events
)
SELECT CAST(COMPANY_ID AS INTEGER) AS company_id,
       TRY_CAST(nullif(regexp_extract(trim(LOCATION_ID, E' \t\n\r\f'),
                                      '^([+-]?[0-9]+)(\.0*)?$', 1), '') AS INTEGER) AS location_id,
       CAST(USER_ID AS INTEGER) AS user_id,
       ts AT TIME ZONE 'UTC' AS created_at,
       PRODUCT_AREA AS product_area, EVENT_ACTION AS event_action, DEVICE_OS AS device_os,
       EXPORT_BATCH AS export_batch
FROM parsed
WHERE CREATED_AT IS NULL OR ts IS NOT NULL
"""
