"""Data-quality rules evaluated by Spark, and their result rows.

A rule is a small value object; ``evaluate_rules`` turns a list of rules into
one DataFrame of result rows (``workpulse.schema.RESULT_SCHEMA``) whose
evaluation is a single Spark job:

* schema rules (column exists, column type) read only ``df.schema``;
* row count, not-NULL and range rules share one aggregate over one scan;
* each uniqueness rule is a grouped count, reduced map-side before its shuffle,
  so a hot key costs one row per task;
* a decreasing rule sorts by its order key (a range shuffle split by sampled
  bounds), counts rises inside each sorted partition with vectorised pandas code,
  and compares each partition's first value with the previous partition's last.

Column names in rules match the table's columns without regard to case. A rule
on a missing column gives a failed row, never an error.
"""

from __future__ import annotations

import decimal
import functools
import operator
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workpulse.functions.dates import parse_utc_text
from workpulse.schema import RESULT_COLUMNS, RESULT_SCHEMA, type_name

# The per-partition pandas code below is shipped with the job, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rule kinds and the name each carries in result rows.
COLUMN_EXISTS = "column_exists"
COLUMN_TYPE = "column_type"
ROW_COUNT = "row_count"
UNIQUE = "unique"
NOT_NULL = "not_null"
DECREASING = "decreasing"
COMPOUND_UNIQUE = "compound_unique"
BETWEEN = "between"
SUPPORTED_KINDS = (
    COLUMN_EXISTS, COLUMN_TYPE, ROW_COUNT, UNIQUE, NOT_NULL, DECREASING, COMPOUND_UNIQUE, BETWEEN,
)


@dataclass(frozen=True)
class Rule:
    """One data-quality rule.

    ``columns`` holds one name, or several for a compound rule. ``order_by`` is
    the row order a decreasing rule walks: pairs of (column, ascending). Bounds
    of a range rule may be numbers or text; text on a timestamp column is an
    ISO 8601 instant. ``other_arguments`` are pairs of name and JSON text that a
    stored rule carries and no check reads; ``meta`` is its stored remarks as JSON.
    """

    kind: str
    columns: tuple[str, ...] = ()
    type_name: str | None = None
    row_count: int | None = None
    min_value: object = None
    max_value: object = None
    strict_min: bool = False
    strict_max: bool = False
    order_by: tuple[tuple[str, bool], ...] = field(default=())
    other_arguments: tuple[tuple[str, str], ...] = ()
    meta: str = "{}"

    @property
    def target(self) -> str | None:
        return ",".join(self.columns) if self.columns else None


def column_exists(column: str) -> Rule:
    return Rule(COLUMN_EXISTS, (column,))


def column_type(column: str, expected: str) -> Rule:
    return Rule(COLUMN_TYPE, (column,), type_name=expected)


def row_count(expected: int) -> Rule:
    return Rule(ROW_COUNT, row_count=expected)


def unique(column: str) -> Rule:
    return Rule(UNIQUE, (column,))


def not_null(column: str) -> Rule:
    return Rule(NOT_NULL, (column,))


def decreasing(column: str, order_by: Sequence[tuple[str, bool]] = ()) -> Rule:
    return Rule(DECREASING, (column,), order_by=tuple(order_by))


def compound_unique(columns: Sequence[str]) -> Rule:
    return Rule(COMPOUND_UNIQUE, tuple(columns))


def between(column: str, min_value: object = None, max_value: object = None,
            strict_min: bool = False, strict_max: bool = False) -> Rule:
    return Rule(BETWEEN, (column,), min_value=min_value, max_value=max_value,
                strict_min=strict_min, strict_max=strict_max)


def _c(name: str) -> Column:
    """A top-level column by its exact name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The table's own spelling of ``name``, matched without regard to case."""
    if name in df.columns:
        return name
    folded = name.casefold()
    for c in df.columns:
        if c.casefold() == folded:
            return c
    return None


def _literal_row(suite: str, no: int, rule: str, target: str | None, success: bool,
                 element_count: int | None = None, unexpected_count: int | None = None,
                 observed: str | None = None) -> tuple:
    return (suite, no, rule, target, success, element_count, unexpected_count, observed)


def _result_struct(suite: str, no: int, rule: Rule, element_count: Column,
                   unexpected_count: Column | None, success: Column,
                   observed: Column | None = None) -> Column:
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(no).cast("int").alias("rule_no"),
        F.lit(rule.kind).alias("rule"),
        F.lit(rule.target).cast("string").alias("target"),
        success.alias("success"),
        element_count.cast("bigint").alias("element_count"),
        (unexpected_count if unexpected_count is not None else F.lit(None)).cast("bigint")
        .alias("unexpected_count"),
        (observed if observed is not None else F.lit(None)).cast("string").alias("observed"),
    )


def _bound(value: object, data_type: T.DataType) -> Column:
    """A range bound as a literal comparable with a column of ``data_type``;
    NULL when the bound cannot be read as that type."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, str):
            # A bound may be a plain date, or a time without seconds.
            text = re.sub(r"^(\d{4}-\d\d-\d\d)\Z", r"\1T00:00:00Z", value)
            return parse_utc_text(F.lit(re.sub(r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(?!:)", r"\1:00", text)))
        return F.lit(value).try_cast("timestamp")
    if isinstance(data_type, T.DateType):
        return F.lit(str(value)).try_cast("date")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.lit(str(value)).try_cast("double")
    if isinstance(data_type, T.NumericType):
        return F.lit(str(value)).try_cast("decimal(38,6)")
    return F.lit(value).try_cast(data_type)


def _comparable(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.NumericType) and not isinstance(
        data_type, (T.FloatType, T.DoubleType)
    ):
        return column.cast("decimal(38,6)")
    return column


def _outside_decimals(column: Column, data_type: T.DecimalType, rule: Rule) -> Column:
    """``_outside`` for decimals, exactly: bounds are rounded to the column's own scale
    towards the side that leaves every comparison unchanged."""
    tests: list[Column] = []
    for value, strict, sign in ((rule.min_value, rule.strict_min, 1), (rule.max_value, rule.strict_max, -1)):
        if value is None:
            continue
        try:
            bound = decimal.Decimal(str(value))
            up = strict == (sign < 0)
            rounding = decimal.ROUND_CEILING if up else decimal.ROUND_FLOOR
            with decimal.localcontext(prec=200):
                bound = bound.quantize(decimal.Decimal(1).scaleb(-data_type.scale), rounding)
        except decimal.InvalidOperation:
            return F.lit(True)
        if abs(bound) >= decimal.Decimal(10) ** (data_type.precision - data_type.scale):
            # No value of the column reaches this bound.
            tests.append(F.lit((bound > 0) == (sign > 0)))
            continue
        limit = F.lit(str(bound)).cast(data_type)
        beyond = column < limit if sign > 0 else column > limit
        tests.append(beyond | (column == limit) if strict else beyond)
    return functools.reduce(operator.or_, tests, F.lit(False))


def _outside(column: Column, data_type: T.DataType, rule: Rule) -> Column:
    """TRUE for a non-NULL value outside the rule's bounds; NaN is outside.

    A bound that cannot be read as the column's type puts every value outside,
    so a mistyped rule fails instead of passing unnoticed.
    """
    if isinstance(data_type, T.DecimalType):
        return _outside_decimals(column, data_type, rule)
    value = _comparable(column, data_type)
    tests: list[Column] = []
    if rule.min_value is not None:
        low = _bound(rule.min_value, data_type)
        below = value <= low if rule.strict_min else value < low
        tests.append(F.when(low.isNull(), F.lit(True)).otherwise(below))
    if rule.max_value is not None:
        high = _bound(rule.max_value, data_type)
        above = value >= high if rule.strict_max else value > high
        tests.append(F.when(high.isNull(), F.lit(True)).otherwise(above))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        tests.append(F.isnan(column))
    if not tests:
        return F.lit(False)
    return functools.reduce(operator.or_, [F.coalesce(t, F.lit(False)) for t in tests])


def _duplicate_counts(df: DataFrame, key_sets: list[tuple[str, ...]]) -> DataFrame:
    """One row with, per key set i, ``ec_i`` (rows whose key has a non-NULL value)
    and ``uc_i`` (rows whose key occurs more than once).

    A partly NULL key is an ordinary value and NULL equals NULL, as in grouping.
    Several key sets share one scan and one shuffle through GROUPING SETS; every
    set is counted map-side first, so a hot key costs one row per task.
    """
    columns: list[str] = []
    for key in key_sets:
        columns.extend(c for c in key if c not in columns)

    def present(key: tuple[str, ...]) -> Column:
        return functools.reduce(operator.or_, [_c(c).isNotNull() for c in key])

    if len(key_sets) == 1:
        key = key_sets[0]
        groups = df.where(present(key)).groupBy(*[_c(c) for c in key]).agg(
            F.count(F.lit(1)).alias("_n")
        )
        in_set = [F.lit(True)]
    else:
        groups = df.groupingSets([[_c(c) for c in k] for k in key_sets], *[_c(c) for c in columns]).agg(
            F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")
        )
        width = len(columns)
        in_set = []
        for key in key_sets:
            # grouping_id() sets the bit of every column left out of the set,
            # first column in the most significant bit.
            gid = sum(1 << (width - 1 - i) for i, c in enumerate(columns) if c not in key)
            in_set.append((F.col("_gid") == F.lit(gid)) & present(key))
    n = F.col("_n")
    sums = []
    for i, member in enumerate(in_set):
        sums.append(F.coalesce(F.sum(F.when(member, n)), F.lit(0)).alias(f"ec_{i}"))
        sums.append(F.coalesce(F.sum(F.when(member & (n > 1), n)), F.lit(0)).alias(f"uc_{i}"))
    return groups.agg(*sums)


def _sortable(column: Column, data_type: T.DataType) -> tuple[Column, str]:
    """The column as a value pandas compares in the same order, and its Spark type."""
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(column), "bigint"
    if isinstance(data_type, T.TimestampNTZType):
        return column.cast("string"), "string"
    if isinstance(data_type, T.DateType):
        return F.unix_date(column).cast("bigint"), "bigint"
    if isinstance(data_type, T.DecimalType) and data_type.precision <= 18:
        # The digits as a whole number, which is exact.
        return (column * F.lit(10 ** data_type.scale)).cast("bigint"), "bigint"
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return column.cast("double"), "double"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return column.cast("bigint"), "bigint"
    if isinstance(data_type, T.BooleanType):
        return column.cast("bigint"), "bigint"
    return column.cast("string"), "string"


def _rises_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count rises inside one sorted partition; emit the partition's first and last values."""
    part = None
    rows = 0
    rises = 0
    first = None
    last = None
    for batch in batches:
        if batch.empty:
            continue
        values = batch["v"].to_numpy()
        if part is None:
            part = int(batch["_part"].iloc[0])
            first = values[0]
        elif values[0] > last:
            rises += 1
        rows += len(values)
        if len(values) > 1:
            rises += int(np.count_nonzero(values[1:] > values[:-1]))
        last = values[-1]
    if part is not None:
        yield pd.DataFrame(
            {"_part": [part], "rows": [rows], "rises": [rises], "first_v": [first], "last_v": [last]}
        )


def decreasing_counts(df: DataFrame, column: str, order: list[Column]) -> DataFrame:
    """One row: non-NULL values of ``column``, and values above the previous non-NULL one
    along ``order``. Equal neighbours pass.

    The global order is a range shuffle; nothing is gathered into one task except
    one summary row per partition.
    """
    data_type = df.schema[column].dataType
    value, value_type = _sortable(_c(column), data_type)
    # Rows tied on the order may come in any order; the row id breaks ties so
    # that range partitioning can split even a key shared by a third of all rows.
    walk = (
        df.where(_c(column).isNotNull())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_row_id"))
        .select(value.alias("v"), F.spark_partition_id().alias("_part"))
    )
    summary_schema = (
        f"_part int, rows bigint, rises bigint, first_v {value_type}, last_v {value_type}"
    )
    summary = walk.mapInPandas(_rises_in_partition, summary_schema)
    edges = Window.orderBy("_part")
    return (
        summary.withColumn("prev_last", F.lag("last_v").over(edges))
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("element_count"),
            (
                F.coalesce(F.sum("rises"), F.lit(0))
                + F.count_if(F.col("first_v") > F.col("prev_last"))
            ).alias("unexpected_count"),
        )
    )


def _order_columns(df: DataFrame, order_by: Sequence[tuple[str, bool]]) -> list[Column] | None:
    order: list[Column] = []
    for name, ascending in order_by:
        resolved = resolve_column(df, name)
        if resolved is None:
            return None
        order.append(_c(resolved).asc() if ascending else _c(resolved).desc())
    return order


def evaluate_rules(df: DataFrame, suite: str, rules: Sequence[Rule],
                   default_order: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """Result rows of every rule of a suite on ``df``, computed in one Spark job.

    ``default_order`` is the row order for decreasing rules that name none,
    such as a stored rule applied to a report with a known rank order.
    """
    spark = df.sparkSession
    fixed: list[tuple] = []
    scalar: list[Column] = []
    grouped: list[DataFrame] = []
    uniqueness: list[tuple[int, Rule, tuple[str, ...]]] = []

    def data_part(no: int, rule: Rule, counts: DataFrame) -> DataFrame:
        return counts.select(
            F.inline(F.array(_result_struct(
                suite, no, rule, F.col("element_count"), F.col("unexpected_count"),
                F.col("unexpected_count") == 0,
            )))
        )

    for no, rule in enumerate(rules, start=1):
        if rule.kind not in SUPPORTED_KINDS:
            fixed.append(_literal_row(suite, no, rule.kind, rule.target, False,
                                      observed="unsupported"))
            continue
        if rule.kind == ROW_COUNT:
            n = F.count(F.lit(1))
            expected = F.lit(rule.row_count).cast("bigint")
            scalar.append(_result_struct(
                suite, no, rule, n, None, F.coalesce(n == expected, F.lit(False)),
                n.cast("string"),
            ))
            continue
        resolved = [resolve_column(df, c) for c in rule.columns]
        if not resolved or any(r is None for r in resolved):
            fixed.append(_literal_row(suite, no, rule.kind, rule.target, False))
            continue
        if rule.kind == COLUMN_EXISTS:
            found = type_name(df.schema[resolved[0]].dataType)
            fixed.append(_literal_row(suite, no, rule.kind, rule.target, True, observed=found))
        elif rule.kind == COLUMN_TYPE:
            found = type_name(df.schema[resolved[0]].dataType)
            fixed.append(_literal_row(suite, no, rule.kind, rule.target,
                                      found == rule.type_name, observed=found))
        elif rule.kind == NOT_NULL:
            nulls = F.count_if(_c(resolved[0]).isNull())
            scalar.append(_result_struct(suite, no, rule, F.count(F.lit(1)), nulls, nulls == 0))
        elif rule.kind == BETWEEN:
            data_type = df.schema[resolved[0]].dataType
            c = _c(resolved[0])
            out = F.count_if(c.isNotNull() & _outside(c, data_type, rule))
            scalar.append(_result_struct(suite, no, rule, F.count(c), out, out == 0))
        elif rule.kind in (UNIQUE, COMPOUND_UNIQUE):
            # A key is a set of columns: order and repeats do not change it.
            uniqueness.append((no, rule, tuple(sorted(set(resolved)))))
        elif rule.kind == DECREASING:
            order = _order_columns(df, rule.order_by or default_order)
            if not order:
                fixed.append(_literal_row(suite, no, rule.kind, rule.target, False,
                                          observed="no row order"))
                continue
            grouped.append(data_part(no, rule, decreasing_counts(df, resolved[0], order)))

    if uniqueness:
        key_sets = list(dict.fromkeys(key for _, _, key in uniqueness))
        counts = _duplicate_counts(df, key_sets)
        rows = []
        for no, rule, key in uniqueness:
            i = key_sets.index(key)
            ec, uc = F.col(f"ec_{i}"), F.col(f"uc_{i}")
            rows.append(_result_struct(suite, no, rule, ec, uc, uc == 0))
        grouped.append(counts.select(F.inline(F.array(*rows))))

    parts: list[DataFrame] = []
    if fixed:
        parts.append(spark.createDataFrame(fixed, RESULT_SCHEMA))
    if scalar:
        parts.append(df.agg(F.array(*scalar).alias("_r")).select(F.inline("_r")))
    parts.extend(grouped)
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    result = functools.reduce(lambda a, b: a.unionByName(b), parts)
    return result.select(*RESULT_COLUMNS)


def failed_rules(results: DataFrame) -> DataFrame:
    """The result rows of rules that did not pass."""
    return results.where(~F.col("success"))


def evaluate_one(df: DataFrame, rule: Rule, suite: str = "adhoc") -> DataFrame:
    """Result row of a single rule."""
    return evaluate_rules(df, suite, [rule])


# Builders of DuckDB statements that state the result row of a rule; the
# statements beside each job use them.

def sql_row(no: int, rule: str, target: str | None, success: str, element: str, unexpected: str,
            observed: str, suite: str = "adhoc") -> str:
    """SELECT of one result row from SQL expressions for each value."""
    target_sql = "NULL" if target is None else f"'{target}'"
    return (
        f"SELECT '{suite}' AS suite, CAST({no} AS INTEGER) AS rule_no, '{rule}' AS rule, "
        f"CAST({target_sql} AS VARCHAR) AS target, CAST({success} AS BOOLEAN) AS success, "
        f"CAST({element} AS BIGINT) AS element_count, "
        f"CAST({unexpected} AS BIGINT) AS unexpected_count, CAST({observed} AS VARCHAR) AS observed"
    )


def sql_schema_row(no: int, rule: str, target: str, success: bool, observed: str | None,
                   suite: str) -> str:
    """Result row of a schema rule, whose outcome depends only on stored types."""
    obs = "NULL" if observed is None else f"'{observed}'"
    return sql_row(no, rule, target, "true" if success else "false", "NULL", "NULL", obs, suite)


def sql_unique(no: int, rule: str, columns: list[str], suite: str = "adhoc",
               table: str = "usage_events", target: str | None = None) -> str:
    cols = ", ".join(columns)
    present = " OR ".join(f"{c} IS NOT NULL" for c in columns)
    groups = f"(SELECT count(*) AS n FROM {table} WHERE {present} GROUP BY {cols})"
    return (
        sql_row(no, rule, target or ",".join(columns),
                "coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0",
                "coalesce(sum(n), 0)", "coalesce(sum(n) FILTER (WHERE n > 1), 0)", "NULL", suite)
        + f" FROM {groups}"
    )


def sql_between(no: int, column: str, outside: str, suite: str = "adhoc",
                table: str = "usage_events", target: str | None = None) -> str:
    bad = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({outside}))"
    return sql_row(no, "between", target or column, f"{bad} = 0", f"count({column})", bad, "NULL",
                   suite) + f" FROM {table}"


def sql_not_null(no: int, column: str, suite: str = "adhoc", table: str = "usage_events",
                 target: str | None = None) -> str:
    nulls = f"count(*) FILTER (WHERE {column} IS NULL)"
    return sql_row(no, "not_null", target or column, f"{nulls} = 0", "count(*)", nulls, "NULL",
                   suite) + f" FROM {table}"


def sql_row_count(no: int, expected: int, suite: str = "adhoc", table: str = "usage_events") -> str:
    return sql_row(no, "row_count", None, f"count(*) = {expected}", "count(*)", "NULL", "count(*)",
                   suite) + f" FROM {table}"


def sql_decreasing(no: int, column: str, order: str, suite: str = "adhoc",
                   table: str = "usage_events", target: str | None = None) -> str:
    rises = f"count(*) FILTER (WHERE {column} > prev)"
    return (
        sql_row(no, "decreasing", target or column, f"{rises} = 0", "count(*)", rises, "NULL", suite)
        + f" FROM (SELECT {column}, lag({column}) OVER (ORDER BY {order}) AS prev"
        + f" FROM {table} WHERE {column} IS NOT NULL)"
    )
