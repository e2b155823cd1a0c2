"""Calendar parts of timestamps in UTC, independent of the session time zone.

Spark renders a timestamp in the session time zone, so ``dayofmonth`` on a
timestamp changes with ``spark.sql.session.timeZone``. These expressions go
through the epoch instead: the UTC date is the whole number of days since
1970-01-01, and every later step works on a ``date``, which has no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(_col(ts))
    # Floor division on exact multiples: the quotient is an exact integer.
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_day_of_month(ts: Column | str) -> Column:
    """Day of the month, 1 to 31, of a timestamp in UTC."""
    return F.dayofmonth(utc_date(ts))


def utc_day_text(ts: Column | str) -> Column:
    """Day of the month in UTC as digits without a leading zero ('1' to '31')."""
    return utc_day_of_month(ts).cast("string")


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


# Accepted text forms of an event time: ISO date and time separated by 'T' or a
# blank, optional fraction, then 'Z', a +HH:MM / -HH:MM offset, or nothing (UTC).
_ISO_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_EPOCH_MILLIS_TEXT = r"^\d+\z"
# Largest number of milliseconds that a timestamp can hold.
_MAX_MILLIS = 9_223_372_036_854_775


def parse_utc_text(text: Column | str) -> Column:
    """Timestamp from event-time text, or NULL when the text names no real instant.

    Understands ISO 8601 with 'Z', with a numeric offset or with no zone (taken
    as UTC), a blank instead of 'T', and epoch milliseconds written as digits.
    The zone is always explicit before parsing, so the session time zone plays
    no part. Text such as 'N/A', 'yesterday' or '0000-00-00 00:00:00' gives NULL.

    The ISO pattern runs once: a match is rewritten to ``dateTtime.fraction|zone``
    (so a rewritten text always differs from the input), and the mark is then
    turned into an explicit offset. The rewrite sits in the first condition, so
    Spark evaluates it once per row for both the test and the value.
    """
    t = _col(text)
    marked = F.regexp_replace(t, _ISO_TEXT, "$1T$2$3|$4")
    canonical = F.translate(F.regexp_replace(marked, r"\|Z?$", "+00:00"), "|", "")
    # Only text the pattern validated reaches the cast, always with an explicit
    # zone, so Spark's own ISO parser gives the instant; impossible dates are NULL.
    millis = F.when(t.rlike(_EPOCH_MILLIS_TEXT), t.try_cast("long"))
    return (
        F.when(marked != t, canonical.try_cast("timestamp"))
        .when(millis <= F.lit(_MAX_MILLIS), F.timestamp_millis(millis))
    )
