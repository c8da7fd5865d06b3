"""Compare the skew-resistant operators with simple reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    log2,
    spark_partition_id,
    when,
    xxhash64,
)

from cropstar.operators.ordering import (
    exact_median,
    exact_quantile,
    add_row_number,
    with_running_totals,
)
from cropstar.operators.skew import salted_join
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 90% of rows share one key and a third share one value."""
    return spark.range(20_000, numPartitions=5).select(
        "id",
        when(col("id") % 10 > 0, -1).otherwise(floor(log2(col("id") + 1))).alias("key"),
        when(col("id") % 3 == 0, 0.0).otherwise(xxhash64("id") % 5000 / 8).alias("x"),
    )


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_match_window_sum_with_ties_and_nulls(skewed):
    value = when(col("x") < 500, col("id"))
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "running_v": F.sum(value).over(window.orderBy(desc("x"))),
            "total_v": F.sum(value).over(window),
        }
    )
    assert_same_rows(
        with_running_totals(skewed, ["key"], [desc("x")], {"v": value}).toArrow(),
        expected.toArrow(),
    )


def test_running_max_carries_forward_across_all_null_ranges(skewed):
    sparse_value = when(col("id").isin(7, 19_001), col("id"))
    result = with_running_totals(
        skewed, [], ["id"], {"v": sparse_value}, F.max, greatest
    )
    assert collect_sorted_rows(result.groupBy("running_v").count()) == [
        (None, 7),
        (7, 18_994),
        (19_001, 999),
    ]


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = add_row_number(
        spark.range(0, 3000, 3, numPartitions=7), "id", "n", after=10
    )
    assert collect_sorted_rows(numbered_df) == [
        (11 + index, 3 * index) for index in range(1000)
    ]


@pytest.mark.parametrize("fraction", [Fraction(1, 100), Fraction(9, 10)])
def test_quantiles_are_exact_order_statistics(skewed, fraction):
    groups = {key: sorted(group.x) for key, group in skewed.toPandas().groupby("key")}
    expected = [
        (
            key,
            len(xs),
            xs[math.ceil(fraction * len(xs)) - 1],
            xs[math.floor(fraction * len(xs))],
        )
        for key, xs in sorted(groups.items())
    ]
    assert (
        collect_sorted_rows(exact_quantile(skewed, ["key"], col("x"), fraction))
        == expected
    )


def test_medians_are_exact_for_small_groups(spark):
    rng = np.random.default_rng(1)
    groups = {size: rng.normal(size=size) for size in range(1, 330)}
    df = make_df(
        spark, "key int, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )
    expected = [(size, size, np.median(xs)) for size, xs in groups.items()]
    assert (
        collect_sorted_rows(
            exact_median(df.repartition(3), ["key"], col("x"), "median")
        )
        == expected
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    lookup_df = make_df(
        spark, "key bigint, label string", [(-1, "hot"), (5, "cold"), (99, "unused")]
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], ["id"])
    unsalted_df = skewed.join(lookup_df, "key")
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())
    assert (
        get_max_partition_fraction(salted_df)
        < 0.8
        < get_max_partition_fraction(unsalted_df)
    )
