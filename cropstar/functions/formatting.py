"""Number formatting for Brazilian reports. Values are rounded half to even, and nulls are shown as ``n/d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    lit,
    translate,
    when,
)

UNKNOWN = "n/d"


def _format_magnitude(value: Column, decimals: int) -> Column:
    """Format the absolute value as ``1,234.50``. The decimal cast removes floating-point representation error."""
    return format_number(
        bround(F.abs(value).try_cast("decimal(38,10)"), decimals), decimals
    )


def _sign(value: Column, positive_sign: str = "") -> Column:
    return when(value < 0, "-").otherwise(positive_sign)


def format_number_br(value: Column, decimals: int = 0) -> Column:
    """Format a number as ``1.234,50``. A negative value keeps its sign even if it rounds to zero."""
    formatted = concat(
        _sign(value), translate(_format_magnitude(value, decimals), ",.", ".,")
    )
    return coalesce(formatted, lit(UNKNOWN))


def format_percent(value: Column, signed: bool = False) -> Column:
    """Format a percentage as ``54.3%`` (``+54.3%`` if signed), with one decimal place and no thousands separator."""
    digits = translate(_format_magnitude(value, 1), ",", "")
    return coalesce(
        concat(_sign(value, "+" if signed else ""), digits, lit("%")), lit(UNKNOWN)
    )
