"""Strict parsing and cleaning of string fields in bulk files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    floor,
    from_json,
    json_array_length,
    length,
    lit,
    lpad,
    replace,
    substring,
    trim,
    try_element_at,
    when,
)

from granary.functions import ColumnOrName, as_column
from granary.functions.numeric import finite_or_null

_DIGITS_PATTERN = r"\A[0-9]+\z"
_FOUR_DIGITS_PATTERN = r"\A[0-9]{4}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Spark's JSON reader accepts single quotes and unquoted NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Trim and parse a digits-only string as ``data_type``, returning null on invalid input or overflow."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DIGITS_PATTERN), trimmed.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``12F``, ``NaN`` and ``Infinity``."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def period_to_year(label: ColumnOrName) -> Column:
    """Convert a period label to a year: ``2021``, ``2021/22`` and ``2020-2022`` (the midpoint) all map to 2021."""
    trimmed = trim(label)
    start_year, end_year = (
        _parse_four_digit_year(substring(trimmed, position, 4)) for position in (1, -4)
    )
    return when(
        trimmed.contains("-"), floor((start_year + end_year) / 2).cast("int")
    ).otherwise(start_year)


def _parse_four_digit_year(text: Column) -> Column:
    return when(text.rlike(_FOUR_DIGITS_PATTERN), text.try_cast("int"))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return trimmed_or_empty(text) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(~is_blank(text), as_column(text))


def trimmed_or_empty(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and replace null with an empty string."""
    return coalesce(trim(text), lit(""))


def normalize_geography_code(text: ColumnOrName, width: int = 3) -> Column:
    """Strip spreadsheet apostrophes from a code and zero-pad it to ``width``. Longer codes are not truncated."""
    code = blank_to_null(trim(replace(text, lit("'"))))
    return when(length(code) < width, lpad(code, width, "0")).otherwise(code)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(
    code: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code to its label using a small lookup, returning ``default`` for null or unmapped codes."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, code), lit(default))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one valid JSON object. Returns false for null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped both in an object
    whose trailing sentinel field must be parsed and in an array that must have exactly one element.
    """
    wrapped_object = concat(lit('{"value":'), text, lit(',"closed":true}'))
    wrapped_array = concat(lit("["), text, lit("]"))
    is_single_value = from_json(wrapped_object, "closed boolean", STRICT_JSON_OPTIONS)[
        "closed"
    ] & (json_array_length(wrapped_array) == 1)
    return coalesce(as_column(text).rlike(r"\A\s*\{") & is_single_value, lit(False))
