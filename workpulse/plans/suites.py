"""The stock rule suites and their conversion to and from stored documents.

A stored suite is one JSON document with ``expectation_suite_name``, ``meta``,
``ge_cloud_id``, ``data_asset_type`` and ``expectations``; each expectation has
``expectation_type``, ``kwargs`` and ``meta``. The table of stored suites has
one row per saved version: ``suite_name, saved_at, body``.
"""

from __future__ import annotations

from collections.abc import Sequence

from workpulse.operators import rules as R
from workpulse.operators.reports import RANK_COLUMN
from workpulse.plans.documents import KNOWN_ARGUMENTS, from_json, rule_fields, to_json
from workpulse.schema import INPUT_COLUMN_TYPES

# Stored expectation types and the rule kind each one means.
EXPECTATION_KINDS: dict[str, str] = {
    "expect_column_to_exist": R.COLUMN_EXISTS,
    "expect_column_values_to_be_of_type": R.COLUMN_TYPE,
    "expect_table_row_count_to_equal": R.ROW_COUNT,
    "expect_column_values_to_be_unique": R.UNIQUE,
    "expect_column_values_to_not_be_null": R.NOT_NULL,
    "expect_column_values_to_be_decreasing": R.DECREASING,
    "expect_compound_columns_to_be_unique": R.COMPOUND_UNIQUE,
    "expect_column_values_to_be_between": R.BETWEEN,
}
_EXPECTATION_TYPES = {kind: name for name, kind in EXPECTATION_KINDS.items()}

# Row order of the busiest-locations report as stored: its rank positions,
# recorded by ``with_rank_position``.
TOP_LOCATIONS_ORDER: tuple[tuple[str, bool], ...] = ((RANK_COLUMN, True),)


def input_suite() -> list[R.Rule]:
    """The event feed carries the seven expected column types."""
    return [R.column_type(name, expected) for name, expected in INPUT_COLUMN_TYPES]


def top_locations_suite(n: int = 20) -> list[R.Rule]:
    """Shape, size, uniqueness and order of the busiest-locations report.

    The order rule walks the report's rank positions, so evaluate it on
    ``with_rank_position(report)``.
    """
    return [
        R.column_exists("LOCATION_ID"),
        R.column_exists("TOTAL_COUNT"),
        R.column_type("TOTAL_COUNT", "LongType"),
        R.row_count(n),
        R.unique("LOCATION_ID"),
        R.not_null("LOCATION_ID"),
        R.decreasing("TOTAL_COUNT", TOP_LOCATIONS_ORDER),
    ]


def first_week_suite() -> list[R.Rule]:
    """Columns, unique company and a boolean flag in the first-week report."""
    return [
        R.column_exists("COMPANY_ID"),
        R.column_exists("TIMESHEETS_ACTIVE_FIRST_WEEK"),
        R.unique("COMPANY_ID"),
        R.column_type("TIMESHEETS_ACTIVE_FIRST_WEEK", "BooleanType"),
    ]


def location_device_suite() -> list[R.Rule]:
    """Columns, unique pair and positive long counts in the location-by-device report."""
    return [
        R.column_exists("LOCATION_ID"),
        R.column_exists("DEVICE_OS"),
        R.column_exists("TOTAL_EVENTS"),
        R.compound_unique(["LOCATION_ID", "DEVICE_OS"]),
        R.column_type("TOTAL_EVENTS", "LongType"),
        R.between("TOTAL_EVENTS", 0, None, strict_min=True),
    ]


def stock_suites(n: int = 20) -> dict[str, list[R.Rule]]:
    """The four stock suites by the name they are stored under."""
    return {
        "input": input_suite(),
        "top_locations": top_locations_suite(n),
        "first_week_activity": first_week_suite(),
        "events_by_location_device": location_device_suite(),
    }


def rule_to_expectation(rule: R.Rule) -> dict:
    """The stored form of a rule, with everything that ``rule_from_expectation`` reads."""
    arguments: dict[str, object] = {}
    if rule.kind == R.COMPOUND_UNIQUE or len(rule.columns) > 1:
        arguments["column_list"] = list(rule.columns)
    elif rule.columns:
        arguments["column"] = rule.columns[0]
    given = {"type_": rule.type_name, "value": rule.row_count, "min_value": rule.min_value, "max_value": rule.max_value}
    arguments |= {name: value for name, value in given.items() if value is not None}
    arguments |= {name: True for name in ("strict_min", "strict_max") if getattr(rule, name)}
    if rule.order_by:
        arguments["order_by"] = [list(pair) for pair in rule.order_by]
    arguments |= {name: from_json(text) for name, text in rule.other_arguments}
    return {
        "expectation_type": _EXPECTATION_TYPES.get(rule.kind, rule.kind),
        "meta": from_json(rule.meta),
        "kwargs": arguments,
    }


def suite_document(name: str, rules: Sequence[R.Rule]) -> str:
    """A suite as one JSON document in the stored format."""
    from workpulse import __version__

    return to_json(
        {
            "expectation_suite_name": name,
            "meta": {"library_version": f"workpulse {__version__}"},
            "ge_cloud_id": None,
            "data_asset_type": "Dataset",
            "expectations": [rule_to_expectation(r) for r in rules],
        }
    )


def rule_from_expectation(text: str) -> R.Rule:
    """A rule from its stored JSON; number bounds keep their written digits."""
    expectation = from_json(text)
    fields, arguments = rule_fields(expectation), expectation["kwargs"]
    kind = fields["expectation_type"]
    # An argument that its field cannot hold, such as a value that is no row count, is carried along.
    held = {"value": fields["row_count"] is not None}
    other = {k: v for k, v in arguments.items() if k not in KNOWN_ARGUMENTS or not held.get(k, True)}
    return R.Rule(
        kind=EXPECTATION_KINDS.get(kind, kind),
        columns=tuple(fields["columns"] or ()),
        type_name=fields["type_name"],
        row_count=fields["row_count"],
        min_value=arguments.get("min_value"),
        max_value=arguments.get("max_value"),
        strict_min=fields["strict_min"],
        strict_max=fields["strict_max"],
        order_by=tuple((column, ascending) for column, ascending in arguments.get("order_by", ())),
        other_arguments=tuple((name, to_json(value)) for name, value in other.items()),
        meta=to_json(expectation.get("meta", {})),
    )
