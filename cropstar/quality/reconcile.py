"""Reconcile totals against external control totals or independently computed results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cropstar.functions.arithmetic import excess_over_share, ratio, total
from cropstar.operators.star import Star
from cropstar.schema import HARVEST_KEY, MEASURES, DIM_PLACE, TONNES, DIM_YEAR


def reconcile(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str], tolerance: float = 0.02
) -> DataFrame:
    """Compare ``actual_t`` with ``expected_t`` using a full outer join. Both inputs must be unique on ``keys``.

    ``status`` is ``no_actual``, ``no_expected``, ``ok`` (within the relative tolerance) or ``differs``.
    """
    difference = col("actual_t") - col("expected_t")
    abs_expected = F.abs("expected_t")
    status = (
        when(col("actual_t").isNull(), "no_actual")
        .when(col("expected_t").isNull(), "no_expected")
        .when(excess_over_share(F.abs(difference), tolerance, abs_expected) <= 0, "ok")
        .otherwise("differs")
    )
    return actual.join(expected, list(keys), "full").select(
        *keys,
        "actual_t",
        "expected_t",
        ratio(difference, abs_expected).alias("rel_diff"),
        status.alias("status"),
    )


def reconcile_control_totals(
    star: Star, control_totals: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Compare tonnes per municipality and year with the latest control total, breaking date ties by largest value."""
    keys = ["cod_municipio", "ano"]
    actual = (
        star.flat(DIM_PLACE, DIM_YEAR)
        .groupBy(*keys)
        .agg(total(TONNES).alias("actual_t"))
    )
    latest_total = F.max(struct("publicado_em", "publicado_t")).publicado_t
    return reconcile(
        actual,
        control_totals.groupBy(*keys).agg(latest_total.alias("expected_t")),
        keys,
        tolerance,
    )


def diff_harvests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the harvests added, removed or revised between two denormalized star schemas.

    Rows are matched on the natural key because the inputs have unrelated surrogate keys.
    """

    def sum_measures(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*HARVEST_KEY).agg(
            struct(*(total(name).alias(name) for name in MEASURES)).alias(side)
        )

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("revised")
    )
    return (
        sum_measures(old_df, "old")
        .join(sum_measures(new_df, "new"), list(HARVEST_KEY), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *HARVEST_KEY,
            change_type.alias("change"),
            before[TONNES].alias("old_t"),
            after[TONNES].alias("new_t"),
        )
    )


def compare_with_files(files: Star, loaded: Star) -> DataFrame:
    """Compare row counts and tonnes between source files and the warehouse, for each state and year in the files."""

    def summarize(star: Star, prefix: str) -> DataFrame:
        aggregations = (
            count("*").alias(f"{prefix}_rows"),
            total(TONNES).alias(f"{prefix}_t"),
        )
        return star.flat(DIM_PLACE, DIM_YEAR).groupBy("uf", "ano").agg(*aggregations)

    row_counts_match = col("file_rows") == col("warehouse_rows")
    return (
        summarize(files, "file")
        .join(summarize(loaded, "warehouse"), ["uf", "ano"], "left")
        .fillna({"warehouse_rows": 0})
        .withColumn(
            "agree", row_counts_match & col("file_t").eqNullSafe(col("warehouse_t"))
        )
    )
