"""Bitmap-based distinct counts of integer positions.

Grouping by ``position_word`` packs 64 consecutive positions into one word. Setting a bit is
idempotent, so duplicates count once, and partial aggregates can be merged map-side.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
)


def position_word(position: Column) -> Column:
    """Return the index of the 64-bit word that contains the position's bit."""
    return shiftright(position, 6)


def count_positions(position: Column) -> Column:
    """Count the distinct non-null positions in a group. All positions must fall within the same word."""
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )
    return coalesce(bit_count(bit_or(bitmask)), lit(0)).cast("bigint")
