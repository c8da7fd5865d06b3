"""Parse strings into typed values. Invalid input becomes null; it never defaults to zero or raises.

Extracts are parsed leniently (any whitespace, exponents, ``2020.0``); staged data is parsed strictly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from cropstar.functions.text import look_up, strip
from cropstar.schema import AMOUNT_TYPE

# Missing-value markers used by the source, mapped to the reason the value is missing.
MARKERS = {
    "-": "dash",
    "..": "not_available",
    "...": "not_applicable",
    "X": "withheld",
    "": "blank",
    "nan": "blank",
}

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A{_DECIMAL}(?:[eE][+-]?[0-9]++)?\z"
# Fast path: almost every extract value matches this pattern, so it is tried before the more expensive checks.
_PLAIN_DIGITS = r"\A[0-9]{1,16}\z"


def parse_amount(text: Column) -> Column:
    """Parse an extract amount, rounding half away from zero to 2 places. Markers and invalid values become null."""
    trimmed = strip(text)
    return (
        when(text.rlike(_PLAIN_DIGITS), text.try_cast("bigint").try_cast(AMOUNT_TYPE))
        .when(~trimmed.rlike(_NUMBER), None)
        # A decimal cast would expand every digit of a value like 1e-999999999.
        .when(F.abs(trimmed.try_cast("double")) < 0.001, lit(0).cast(AMOUNT_TYPE))
        .otherwise(trimmed.try_cast(AMOUNT_TYPE))
    )


def parse_whole_number(text: Column, integer_type: str) -> Column:
    """Parse an extract code or year. Accepts ``2020.0`` and ``2.02e3``; fractions and overflows become null."""
    trimmed = strip(text)
    num_integer_digits = length(regexp_extract(trimmed, r"\A[+-]?([0-9]*)", 1))
    exponent = coalesce(
        regexp_substr(trimmed, lit(r"(?<=[eE]).+")).try_cast("double"), lit(0)
    )
    digits = regexp_replace(trimmed, r"[eE].+|[+.-]", "")
    last_nonzero_pos = length(regexp_extract(digits, r"\A[0-9]*[1-9]", 0))
    return (
        when(text.rlike(_PLAIN_DIGITS), text.try_cast(integer_type))
        .when(~trimmed.rlike(_NUMBER), None)
        .when(last_nonzero_pos == 0, lit(0).cast(integer_type))
        .when(
            last_nonzero_pos <= num_integer_digits + exponent,
            trimmed.try_cast("decimal(38,0)").try_cast(integer_type),
        )
    )


def missing_reason(text: Column) -> Column:
    """Map a non-numeric value to its missing-value reason, or ``junk`` if it is not a known marker."""
    return coalesce(look_up(coalesce(strip(text), lit("")), MARKERS), lit("junk"))


def staged_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer of ASCII digits, allowing a sign and surrounding ASCII spaces."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(integer_type))


def staged_amount(text: Column) -> Column:
    """Parse a decimal with no exponent, allowing surrounding ASCII spaces and rounding half away from zero."""
    return when(text.rlike(rf"\A *{_DECIMAL} *\z"), text.try_cast(AMOUNT_TYPE))


def staged_flag(text: Column) -> Column:
    """Parse ``True`` or ``False``, ignoring ASCII case. A plain boolean cast would also accept ``yes`` and ``1``."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def staged_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-mm-dd format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
