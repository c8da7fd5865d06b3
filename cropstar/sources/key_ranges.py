"""Build a bounded-size predicate that covers any number of keys and enables Parquet page skipping."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_MAX_RANGES = 600
_SHIFTS = (0, 3, 6, 9, 12, 15, 18, 63)


def _balanced_or(conditions: list[Column]) -> Column:
    """OR the conditions together as a balanced tree, since a long chain would overflow the optimizer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])


def _equality_predicate(columns: list[str], values: tuple) -> Column:
    condition = lit(True)
    for name, value in zip(columns, values):
        condition &= col(name) == lit(value)
    return condition


def _range_predicate(
    column: str, ranges: list[tuple[int, int]], max_merge_gap: int
) -> Column:
    """Build a predicate matching any of the ranges. Each range adds planning time, so nearby ranges are merged."""
    merged: list[list[int]] = []
    for lower, upper in sorted(ranges):
        if merged and lower - merged[-1][1] <= max_merge_gap:
            merged[-1][1] = upper
        else:
            merged.append([lower, upper])
    return expr(
        " OR ".join(
            f"`{column}` >= {lower} AND `{column}` <= {upper}"
            for lower, upper in merged
        )
    )


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches all the given keys, with few false positives.

    Columns are matched by equality, so they must have few distinct combinations. The exception is a trailing
    integer column, which is matched by ranges that are as narrow as the limit on the range count allows.
    """
    if not isinstance(keys_df.schema[-1].dataType, IntegralType):
        return _balanced_or(
            [
                _equality_predicate(keys_df.columns, values)
                for values in keys_df.distinct().collect()
            ]
        )
    *prefix_cols, range_col = keys_df.columns
    # Unlike approx_count_distinct, whose buffer has dozens of columns, an HLL sketch adds little codegen overhead.
    sketches = (
        hll_sketch_agg(xxhash64(*prefix_cols, shiftright(range_col, bits)))
        for bits in _SHIFTS
    )
    counts = keys_df.agg(*map(hll_sketch_estimate, sketches)).first()
    shift = next(
        (bits for bits, count in zip(_SHIFTS, counts) if count <= _MAX_RANGES),
        _SHIFTS[-1],
    )
    bounds_df = keys_df.groupBy(*prefix_cols, shiftright(range_col, shift)).agg(
        F.min(range_col), F.max(range_col)
    )
    ranges_by_prefix = defaultdict(list)
    for *values, _, lower, upper in bounds_df.dropna().collect():
        ranges_by_prefix[tuple(values)].append((lower, upper))
    return _balanced_or(
        [
            _equality_predicate(prefix_cols, values)
            & _range_predicate(range_col, ranges, 1 << shift)
            for values, ranges in ranges_by_prefix.items()
        ]
    )
