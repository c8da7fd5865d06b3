"""Sums and ratios of amounts.

Amounts are summed as decimals, so totals do not depend on partitioning. Ratios such as
yield are never stored or averaged: they are recomputed from sums at the requested grain.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, try_divide

from cropstar.schema import TOTAL_TYPE


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts or counts as doubles, returning null if either is null or the denominator is zero.

    Scaling both to whole hundredths means only the division rounds, so equal ratios compare equal and tie in ranks.
    """
    return try_divide(
        *(
            (_to_column(operand) * 100).cast("double")
            for operand in (numerator, denominator)
        )
    )


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` without rounding."""
    return ratio(_to_column(part) * 100, whole)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change between two ratios, or null if ``old`` is null or zero."""
    return (try_divide(new, old) - 1) * 100


def roundable_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a decimal quotient that rounds to 3 or fewer decimal places the same way as the exact quotient.

    The quotient is computed to four places, and a fifth digit adjusts it towards the exact value. This avoids
    false ties from double rounding and preserves the sign of arbitrarily small values.
    """
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    quotient = try_divide(numerator.cast("decimal(32,2)"), denominator).cast(
        "decimal(32,4)"
    )
    error_sign = signum(numerator - quotient * denominator) * signum(denominator)
    return quotient + error_sign.cast("int") * Decimal("0.00001")


def excess_over_share(amount: Column, share: float, whole: Column) -> Column:
    """Return a value with the same sign as ``amount - share * whole``, for exact threshold comparisons."""
    fraction = Fraction(str(share))
    return amount * fraction.denominator - whole * fraction.numerator
