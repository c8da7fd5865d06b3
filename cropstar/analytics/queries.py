"""Analytics queries over a directory of tables. See the underlying modules for details of each report."""

from pyspark.sql import DataFrame, SparkSession

from cropstar.analytics import (
    area_loss,
    concentration,
    dashboard,
    growth,
    panel,
    prices,
    production,
    productivity,
    sketches,
)
from cropstar.sources.tables import read_flat, read_star, read_table
from cropstar.storage import materialize


def production_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact row count and total tonnes per year."""
    return production.production_by_year(read_star(spark, tables_dir))


def production_yoy_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return annual tonnes and year-over-year percentage change per state."""
    return production.production_yoy(read_star(spark, tables_dir))


def top_soy_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 soy-producing municipalities in the latest year."""
    return production.top_municipalities(read_star(spark, tables_dir))


def top_producers_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 producers per state, crop and year."""
    return production.top_producers_per_state(read_flat(spark, tables_dir))


def rank_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank states by tonnes produced."""
    return production.rank_states(read_flat(spark, tables_dir))


def rank_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all municipalities by tonnes produced."""
    return production.rank_municipalities(read_flat(spark, tables_dir))


def period_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the denormalized fact rows for the first and latest years."""
    return panel.filter_first_and_latest_year(read_flat(spark, tables_dir))


def production_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure production concentration across municipalities in the latest year."""
    return concentration.production_concentration(read_flat(spark, tables_dir))


def concentration_by_crop_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure production concentration per crop and year."""
    return concentration.concentration_by_crop_year(read_flat(spark, tables_dir))


def weighted_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yield per state, crop and year using three methods."""
    return productivity.weighted_yield(read_flat(spark, tables_dir))


def relevant_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the states with enough production to include in comparisons."""
    return productivity.relevant_states(read_flat(spark, tables_dir)).select(
        "uf", "last_year", "producao_t", "share"
    )


def yield_change_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the long-term yield change for major producing states."""
    return productivity.yield_change_by_state(read_flat(spark, tables_dir))


def yield_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the major producing states with the largest yield increase and decrease."""
    return productivity.yield_extremes(read_flat(spark, tables_dir))


def municipality_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return area and yield per municipality and year."""
    return productivity.municipality_productivity(read_flat(spark, tables_dir))


def yield_mix_vs_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each state's yield into crop mix and efficiency effects."""
    return productivity.yield_mix_vs_efficiency(read_flat(spark, tables_dir))


def yield_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each harvest's yield gap to the top decile in its state."""
    return productivity.yield_benchmark(read_flat(spark, tables_dir))


def crop_failure_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find harvests with yields far below their own recent baseline."""
    return productivity.crop_failure_years(read_flat(spark, tables_dir))


def area_loss_by_state_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute unharvested area per state and crop across all years."""
    return area_loss.area_loss_by_state_product(read_star(spark, tables_dir))


def area_loss_by_state_product_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute unharvested area per state, crop and year for large plantings."""
    return area_loss.area_loss_by_state_product_year(read_flat(spark, tables_dir))


def national_area_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute unharvested area at the national level."""
    return area_loss.national_area_loss(read_flat(spark, tables_dir))


def worst_area_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the large planting with the highest area loss rate."""
    return area_loss.worst_area_loss(read_flat(spark, tables_dir))


def area_loss_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find municipalities with area loss in consecutive years."""
    return area_loss.area_loss_streaks(read_flat(spark, tables_dir))


def price_per_tonne(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the implied price per tonne for each year."""
    return prices.price_per_tonne(read_flat(spark, tables_dir))


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the implied price per tonne between the first and last years."""
    return prices.price_change(read_flat(spark, tables_dir))


def price_volume_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute chained price and volume indices per state."""
    return prices.price_volume_indices(read_flat(spark, tables_dir))


def growth_area_vs_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each state's production growth into area and yield effects."""
    return growth.growth_area_vs_yield(read_flat(spark, tables_dir))


def municipal_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the drivers of year-over-year production change per municipality."""
    return growth.municipal_growth_drivers(read_flat(spark, tables_dir))


def producer_entry_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report entering, exiting and continuing producers for each crop."""
    return growth.producer_entry_exit(read_star(spark, tables_dir))


def leading_crop_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize how municipalities transition between leading crops."""
    return growth.leading_crop_transitions(read_flat(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the dataset's size and coverage."""
    return dashboard.coverage(read_flat(spark, tables_dir))


def production_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the dashboard's production KPIs."""
    return dashboard.production_kpis(read_flat(spark, tables_dir))


def kpis_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute KPIs per account, restricted to the rows it can access."""
    return dashboard.kpis_per_account(
        read_flat(spark, tables_dir), read_table(spark, tables_dir, "access_grants")
    )


def geography_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate volume and yield at each level from country to municipality."""
    return dashboard.geography_drilldown(read_flat(spark, tables_dir))


def formatted_municipal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each municipality's annual metrics for display."""
    return dashboard.formatted_municipal_report(read_flat(spark, tables_dir))


def approx_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize HyperLogLog sketches per crop and year, then estimate distinct municipality counts."""
    return sketches.estimate_growers(
        materialize(sketches.grower_sketches(read_flat(spark, tables_dir)), "growers")
    )


def approx_yield_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 yield per crop and year."""
    return sketches.yield_quantiles(read_star(spark, tables_dir))


def approx_most_fetched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent municipalities in the observations table."""
    return sketches.most_fetched_places(read_table(spark, tables_dir, "observations"))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly sample up to five fact rows per state and crop."""
    return sketches.audit_sample(read_flat(spark, tables_dir))
