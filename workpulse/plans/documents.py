"""Stored suite documents as strict JSON that keeps every number as it was written."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

# Documents are parsed in tasks, whose workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arguments of a stored rule that have a field of their own; all others are carried along as they are.
KNOWN_ARGUMENTS = ("column", "column_list", "type_", "value", "min_value", "max_value",
                   "strict_min", "strict_max", "order_by")


class JsonNumber(str):
    """The text of a JSON number; ``to_json`` writes it back without quotes."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def from_json(text: str):
    """The value of one complete JSON document; anything else raises a ValueError."""
    return json.loads(text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_refuse)


def to_json(value) -> str:
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(name)}: {to_json(item)}" for name, item in value.items()) + "}"
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(map(to_json, value)) + "]"
    return json.dumps(value, allow_nan=False)


def as_text(value) -> str | None:
    """Strings and numbers as written, other values as JSON, null as None."""
    return value if value is None else str(value) if isinstance(value, str) else to_json(value)


def as_count(value) -> int | None:
    """A number without a fraction that fits 64 bits, else None."""
    whole = re.fullmatch(r"(-?\d{1,19})(\.0+)?", value) if isinstance(value, JsonNumber) else None
    return int(whole[1]) if whole and -(2**63) <= int(whole[1]) < 2**63 else None


def rule_fields(expectation) -> dict[str, object]:
    """What a stored rule says, by field; ``definition`` is the rule as JSON without empty arguments."""
    expectation = expectation if isinstance(expectation, dict) else {}
    arguments = expectation.get("kwargs")
    arguments = arguments if isinstance(arguments, dict) else {}
    one, several = arguments.get("column"), arguments.get("column_list")
    columns = [one] if one is not None else several if isinstance(several, list) else None
    given = {k: v for k, v in sorted(arguments.items()) if v is not None and v is not False}
    definition = {"expectation_type": expectation.get("expectation_type"), "kwargs": given}
    if expectation.get("meta"):
        definition["meta"] = expectation["meta"]
    return {
        "expectation_type": as_text(expectation.get("expectation_type")),
        "columns": None if columns is None else [as_text(c) for c in columns],
        "type_name": as_text(arguments.get("type_")),
        "row_count": as_count(arguments.get("value")),
        "min_value": as_text(arguments.get("min_value")),
        "max_value": as_text(arguments.get("max_value")),
        "strict_min": arguments.get("strict_min") is True,
        "strict_max": arguments.get("strict_max") is True,
        "definition": to_json(definition),
    }


def parse_suite(body: str | None) -> tuple[str | None, list[dict[str, object]]]:
    """Why a document cannot be read, or None, and its rules."""
    try:
        document = from_json(body or "")
    except (ValueError, RecursionError):
        return "body is not a complete JSON document", []
    rules = document.get("expectations") if isinstance(document, dict) else None
    if not isinstance(rules, list):
        return "body has no expectations list", []
    return None, [rule_fields(rule) for rule in rules]
