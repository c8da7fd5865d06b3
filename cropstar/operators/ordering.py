"""Running totals, row numbers and exact quantiles over groups of any size.

A window function processes each group in a single task. That works for one municipality's twenty years, but does
not scale to all municipalities in a year. These operators use range partitioning instead.
"""

import operator
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    raise_error,
    spark_partition_id,
    when,
)

from cropstar.operators.spreading import (
    Spread,
    range_partition,
    estimate_num_partitions,
)
from cropstar.storage import materialize

_SKETCH_ACCURACY = 200
# Several times the sketch's rank error, so the true quantile lies inside the bracket.
_BRACKET_MARGIN = 6 / _SKETCH_ACCURACY


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on aggregates by state, crop and year, whose size is bounded."""
    return Window.partitionBy()


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column],
    combine: Callable[[Column | str], Column] = F.sum,
    add: Callable[[Column, Column], Column] = operator.add,
    ranges: int = 0,
) -> DataFrame:
    """Add a cumulative ``running_<name>`` and a group-level ``total_<name>`` column for each entry in ``values``.

    Rows are range-partitioned by group and order. Each partition computes a local running total, offset by the
    total of the group's preceding partitions. The partitions are materialized so both steps see the same
    boundaries. Callers that know the size of ``df`` can set the partition count with ``ranges``.

    Rows that tie in ``order`` share a partition and a running total; add a tiebreaker if there can be many.
    Null values are ignored, and the ``by`` columns must be non-null. For a running maximum, pass ``F.max`` as the
    aggregate ``combine`` and ``F.greatest`` as its two-argument form ``add``.
    """
    partitioned_df = range_partition(df, [*by, *order], ranges).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_key = [*by, "_range"]
    num_partitions = estimate_num_partitions(partitioned_df)
    partitioned_df = Spread(partition_key, num_partitions).deal(partitioned_df)
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*partition_key)
        .agg(*(combine(value).alias(f"_part_{name}") for name, value in values.items()))
        .transform(Spread(by, num_partitions).deal)
        .select(
            *partition_key,
            *(
                combine(f"_part_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in values
            ),
            *(
                combine(f"_part_{name}").over(group_window).alias(f"total_{name}")
                for name in values
            ),
        )
    )
    running_window = Window.partitionBy(*partition_key).orderBy(*order)
    local_totals = partitioned_df.withColumns(
        {
            f"_within_{name}": combine(value).over(running_window)
            for name, value in values.items()
        }
    )

    def build_running_total(name: str) -> Column:
        offset = col(f"_before_{name}")
        local_total = col(f"_within_{name}")
        return coalesce(add(offset, local_total), offset, local_total).alias(
            f"running_{name}"
        )

    # The window has already partitioned and sorted the rows as a sort-merge join requires.
    joined_df = local_totals.join(offsets.hint("merge"), partition_key)
    return joined_df.select(
        *df.columns,
        *map(build_running_total, values),
        *(f"total_{name}" for name in values),
    )


def add_row_number(
    df: DataFrame, order: str, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at ``after + 1``. The ``order`` column must be unique."""
    numbered_df = with_running_totals(df, [], [order], {"rows": lit(1)})
    return numbered_df.select(
        (col("running_rows") + after).alias(output_col), *df.columns
    )


def exact_quantile(
    df: DataFrame, by: Sequence[str], value: Column, fraction: Fraction
) -> DataFrame:
    """Return the two order statistics around a quantile for each group. Values must be finite, non-null doubles.

    With a group's ``n`` values in ascending order, ``lower`` is at position ceil(fraction * n) and ``upper``
    at floor(fraction * n) + 1. An approximate percentile sketch first brackets the quantile. Values outside the
    bracket are only counted, so just a few percent are shuffled and sorted. ``df`` is read twice.
    """
    values = df.select(*by, value.alias("_value"))
    percentiles = [
        max(0.0, fraction - _BRACKET_MARGIN),
        min(1.0, fraction + _BRACKET_MARGIN),
    ]
    brackets = values.groupBy(*by).agg(
        percentile_approx("_value", percentiles, _SKETCH_ACCURACY).alias("_ends")
    )
    value_col = col("_value")
    bounds = col("_ends")
    infinity = float("inf")
    bucketed_value = (
        when(value_col < bounds[0], -infinity)
        .when(value_col > bounds[1], infinity)
        .otherwise(value_col)
    )
    counts = (
        values.join(materialize(brackets, "brackets"), list(by))
        .groupBy(*by, bucketed_value.alias("_value"))
        .count()
    )
    ranked_df = with_running_totals(counts, by, ["_value"], {"n": col("count")})
    rank_diff = (
        col("running_n") * fraction.denominator - col("total_n") * fraction.numerator
    )

    def find_min_where(condition: Column) -> Column:
        min_value = F.min(when(condition, value_col))
        return when(
            F.abs(min_value) == infinity, raise_error("A quantile left its bracket.")
        ).otherwise(min_value)

    return ranked_df.groupBy(*by).agg(
        F.max("total_n").alias("n"),
        find_min_where(rank_diff >= 0).alias("lower"),
        find_min_where(rank_diff > 0).alias("upper"),
    )


def exact_median(
    df: DataFrame, by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the count ``n`` and exact median per group, averaging the two middle values for even counts."""
    median_bounds = exact_quantile(df, by, value, Fraction(1, 2))
    return median_bounds.select(
        *by, "n", ((col("lower") + col("upper")) / 2).alias(output_col)
    )
