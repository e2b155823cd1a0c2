"""Rule results against pure-Python counts on generated tables."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from workpulse.operators import rules as R

values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
reals = st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 0.5, 2.0, float("nan")]))
rows = st.lists(st.tuples(st.integers(min_value=0, max_value=10_000), values, values, reals),
                max_size=40, unique_by=lambda r: r[0])


def brute(table):
    a = [r[1] for r in table]
    keys = [(r[1], r[2]) for r in table]
    present_a = [v for v in a if v is not None]
    count_a = Counter(present_a)
    present_keys = [k for k in keys if k != (None, None)]
    count_keys = Counter(present_keys)
    ordered = [r[2] for r in sorted(table, key=lambda r: r[0]) if r[2] is not None]
    real = [r[3] for r in table if r[3] is not None]
    return {
        1: (len(table), None),
        2: (len(present_a), sum(c for c in count_a.values() if c > 1)),
        3: (len(table), sum(v is None for v in a)),
        4: (len(present_keys), sum(c for c in count_keys.values() if c > 1)),
        5: (len(ordered), sum(1 for x, y in zip(ordered, ordered[1:]) if y > x)),
        6: (len(present_a), sum(1 for v in present_a if not (-1 < v <= 2))),
        7: (len(real), sum(1 for v in real if math.isnan(v) or v < 0)),
    }


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_rules_agree_with_brute_force(spark, table):
    df = spark.createDataFrame(table, "pos int, a int, b int, x double")
    rules = [
        R.row_count(len(table)),
        R.unique("a"),
        R.not_null("a"),
        R.compound_unique(["a", "b"]),
        R.decreasing("b", [("pos", True)]),
        R.between("a", -1, 2, strict_min=True),
        R.between("x", 0, None),
    ]
    got = {r["rule_no"]: (r["element_count"], r["unexpected_count"], r["success"])
           for r in R.evaluate_rules(df, "p", rules).collect()}
    expected = brute(table)
    for no, (elements, unexpected) in expected.items():
        success = True if no == 1 else unexpected == 0
        assert got[no] == (elements, unexpected, success), no
