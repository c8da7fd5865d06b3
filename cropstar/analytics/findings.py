"""Text summaries of five findings: coverage, concentration, yield, area loss and price."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, format_string

from cropstar.analytics.area_loss import worst_area_loss
from cropstar.analytics.concentration import production_concentration
from cropstar.analytics.dashboard import coverage_of_groups, fact_counts
from cropstar.analytics.prices import price_change
from cropstar.analytics.productivity import yield_extremes
from cropstar.functions.arithmetic import percent, total
from cropstar.functions.formatting import format_number_br, format_percent
from cropstar.schema import MEASURES
from cropstar.session import run_in_parallel
from cropstar.storage import materialize

_FINDINGS = pa.schema(
    {
        "position": "int32",
        "finding": "string",
        "status": "string",
        "figures": pa.list_(pa.string()),
        "text": "string",
    }
)


def _format_finding(df: DataFrame, template: str, *figures: Column) -> DataFrame:
    """Render ``template`` with the figures from ``df``, which has at most one row."""
    figures_df = df.select(
        array(*(figure.cast("string") for figure in figures)).alias("figures")
    )
    return figures_df.withColumn(
        "text",
        format_string(template, *(col("figures")[i] for i in range(len(figures)))),
    )


def _coverage_finding(groups: DataFrame) -> DataFrame:
    return _format_finding(
        coverage_of_groups(groups),
        "The base holds %s facts from %s municipalities, for %s crops and %s years. "
        "Tonnes are unknown, and not counted as zero, in %s of them.",
        format_number_br(col("n_rows")),
        format_number_br(col("n_municipalities")),
        col("n_products"),
        col("n_years"),
        format_percent(col("pct_null_quantity")),
    )


def _concentration_finding(flat: DataFrame) -> DataFrame:
    return _format_finding(
        production_concentration(flat),
        "The harvest of %s owes %s of its tonnes to the fifty largest producers, "
        "and it takes %s of %s municipalities to pass one half.",
        col("ano"),
        format_percent(percent("top_t", "total_t")),
        col("n_to_half"),
        format_number_br(col("n_municipalities")),
    )


def _yield_finding(flat: DataFrame) -> DataFrame:
    return _format_finding(
        yield_extremes(flat),
        "From %s to %s, among the %s states with a hundredth of the tonnes or more, "
        "the change in yield ranged from %s in %s to %s in %s.",
        col("first_year"),
        col("last_year"),
        col("n_relevant"),
        format_percent(col("best_pct"), signed=True),
        col("best_uf"),
        format_percent(col("worst_pct"), signed=True),
        col("worst_uf"),
    )


def _area_loss_finding(flat: DataFrame) -> DataFrame:
    return _format_finding(
        worst_area_loss(flat),
        "The country left %s of its planted area unharvested. "
        "Of the large plantings, %s in %s fared worst in %s, losing %s.",
        format_percent(col("national_pct")),
        col("produto"),
        col("uf"),
        col("ano"),
        format_percent(col("perda_pct")),
    )


def _price_finding(flat: DataFrame) -> DataFrame:
    return _format_finding(
        price_change(flat),
        "A tonne fetched R$ %s in %s and R$ %s in %s, a nominal change of %s.",
        format_number_br(col("first_price")),
        col("first_year"),
        format_number_br(col("last_price")),
        col("last_year"),
        format_percent(col("var_pct"), signed=True),
    )


def build_findings(flat: DataFrame) -> DataFrame:
    """Build the five findings in order, each with its ``text`` and the ``figures`` used in it.

    A finding with insufficient data gets the status ``skipped`` and does not affect the others.
    """
    # No finding needs a finer grain than these two grouping sets, so the facts are read once and never materialized.
    place = ["cod_municipio", "municipio"]
    state_and_crop = ["uf", "produto"]
    groups = flat.groupingSets(
        [[*place, "ano"], [*state_and_crop, "ano"]], *place, *state_and_crop, "ano"
    )
    groups = materialize(
        groups.agg(*fact_counts(), *(total(name).alias(name) for name in MEASURES)),
        "summaries",
    )
    by_place = groups.filter("produto IS NULL")
    by_state = groups.filter("produto IS NOT NULL")
    builders = {
        "coverage": partial(_coverage_finding, groups),
        "concentration": partial(_concentration_finding, by_place),
        "yield": partial(_yield_finding, by_state),
        "loss": partial(_area_loss_finding, by_state),
        "price": partial(_price_finding, by_state),
    }

    def collect_finding(
        position: int, name: str, builder: Callable[[], DataFrame]
    ) -> dict:
        records = ({"status": "ok", **row.asDict()} for row in builder().collect())
        return {
            "position": position,
            "finding": name,
            **next(records, {"status": "skipped"}),
        }

    spark = flat.sparkSession
    tasks = (
        partial(collect_finding, position, *entry)
        for position, entry in enumerate(builders.items(), start=1)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(run_in_parallel(spark, tasks), _FINDINGS)
    )
