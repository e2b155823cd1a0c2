"""Text parsers against independent pure-Python versions on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workpulse.functions import parse_int_text, parse_utc_text

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", t)
    if not m:
        return None
    value = int(m.group(1))
    return value if INT_MIN <= value <= INT_MAX else None


def python_instant(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,15}", text):
        return int(text) * 1000
    m = re.fullmatch(
        r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?",
        text,
    )
    if not m:
        return None
    zone = m.group(4) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    fraction = (m.group(3) or "")[1:].ljust(6, "0")
    try:
        when = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{fraction or '000000'}{zone}")
    except ValueError:
        return None
    delta = when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


int_texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-.0123456789aN/", max_size=14),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=-999, max_value=99999).map(lambda i: f" {i}.000 "),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(int_texts, min_size=1, max_size=60))
def test_parse_int_text_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int_text("t")).collect()]
    assert got == [python_int(t) for t in texts]


def _iso(parts):
    year, month, day, hour, minute, second, fraction, sep, zone = parts
    return f"{year:04d}-{month:02d}-{day:02d}{sep}{hour:02d}:{minute:02d}:{second:02d}{fraction}{zone}"


time_texts = st.one_of(
    st.none(),
    st.sampled_from(["", "N/A", "yesterday", "0000-00-00 00:00:00", "2024-13-01T00:00:00Z"]),
    st.integers(min_value=0, max_value=4_000_000_000_000).map(str),
    st.tuples(
        st.integers(1970, 2037), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23),
        st.integers(0, 59), st.integers(0, 59),
        st.sampled_from(["", ".5", ".123", ".123456"]), st.sampled_from(["T", " "]),
        st.sampled_from(["", "Z", "+02:00", "-04:30", "+00:00"]),
    ).map(_iso),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts, min_size=1, max_size=60))
def test_parse_utc_text_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_text("t"))).collect()]
    assert got == [python_instant(t) for t in texts]
