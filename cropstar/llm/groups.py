"""Salted aggregation for adding group totals to rows when the grouping keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window

from cropstar.operators.skew import SALT, with_salt

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggs: AggregateSpec
) -> DataFrame:
    """Add aggregates to each row, like a window partitioned by ``keys``, without sending a whole group to one task.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own partial results,
    as ``F.sum`` and ``F.min`` can. Groups are salted and pre-aggregated, so only one partial result per salt is
    merged. Rows with a null key are dropped. ``rows`` is scanned twice.
    """
    salted = with_salt(rows, spread_by)
    partials = salted.groupBy(*keys, SALT).agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(group_totals, [*keys, SALT]).drop(SALT)
