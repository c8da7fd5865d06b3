"""Check how reports handle nulls, ties and thresholds against hand-calculated values."""

import pytest

from cropstar.analytics import (
    area_loss,
    concentration,
    dashboard,
    growth,
    prices,
    production,
    productivity,
)
from cropstar.models.trends import fit_yield_trends
from tests.support import assert_rows, make_df, make_harvest_row, make_star

# Municipality codes: three in Mato Grosso, and one each in Paraná, Rio Grande do Sul, Goiás and Bahia.
MT1 = 5100001
MT2 = 5100002
MT3 = 5100003
PR = 4100001
RS = 4300001
GO = 5200001
BA = 2900001


@pytest.fixture
def flat(spark):
    return lambda *harvests: make_star(spark, harvests).flat()


def test_weighted_yield_ignores_nulls_in_each_sum_independently(flat):
    facts = flat(
        *(
            make_harvest_row(MT1, ha=10, t=40),
            make_harvest_row(MT2, ha=30, t=60),
            make_harvest_row(MT3, ha=10),
        ),
        *(
            make_harvest_row(PR, ha=0, t=5),
            make_harvest_row(RS, ha=4),
            make_harvest_row(GO, ha=2, t=0),
        ),
    )
    assert_rows(
        productivity.weighted_yield(facts).drop("produto", "ano"),
        ("GO", 1, 0.0, 0.0, 0.0),
        ("MT", 3, 2.0, 2.5, 3.0),
        ("PR", 1, None, None, None),
        ("RS", 1, None, None, None),
    )


def test_kpis_sum_measures_and_recompute_yield_at_each_grouping_level(flat):
    facts = flat(
        make_harvest_row(MT1, planted=12, ha=10, t=40),
        make_harvest_row(MT1, crop="Milho", ha=30),
        make_harvest_row(MT1, 2021, ha=0, t=20),
    )
    assert_rows(
        dashboard.production_kpis(facts),
        (None, None, 3, 60, 12, 40, None, 1.5),
        (None, "Milho", 1, None, None, 30, None, None),
        (None, "Soja", 2, 60, 12, 10, None, 6.0),
        (2020, None, 2, 40, 12, 40, None, 1.0),
        (2020, "Milho", 1, None, None, 30, None, None),
        (2020, "Soja", 1, 40, 12, 10, None, 4.0),
        (2021, None, 1, 20, None, 0, None, None),
        (2021, "Soja", 1, 20, None, 0, None, None),
    )
    assert_rows(dashboard.production_kpis(flat()))


def test_tied_states_share_a_rank_and_nulls_rank_last(flat):
    facts = flat(
        *(
            make_harvest_row(code, t=t)
            for code, t in {MT1: 4, PR: 4, RS: 2, GO: None, BA: None}.items()
        ),
        make_harvest_row(PR, 2021, t=0),
    )
    expected = [
        (2020, "BA", None, 4, None),
        (2020, "GO", None, 4, None),
        (2020, "MT", 4, 1, 0.4),
        (2020, "PR", 4, 1, 0.4),
    ]
    expected += [(2020, "RS", 2, 3, 0.2), (2021, "PR", 0, 1, None)]
    for crop_filter in ("produto IS NULL", "produto = 'Soja'"):
        assert_rows(
            production.rank_states(facts).filter(crop_filter).drop("produto"), *expected
        )


def test_municipality_ranking_includes_ties_in_cumulative_share(flat):
    facts = flat(
        make_harvest_row(MT1, t=5),
        make_harvest_row(MT1, name="Renamed", t=1),
        make_harvest_row(MT2, t=2),
        make_harvest_row(MT3, t=2),
        make_harvest_row(PR),
    )
    result = production.rank_municipalities(facts).drop("ano")
    assert_rows(
        result,
        (PR, None, 4, None),
        (MT1, 6, 1, 0.6),
        (MT2, 2, 2, 1.0),
        (MT3, 2, 2, 1.0),
    )


def test_top_producers_break_ties_by_code_and_report_share_of_state_total(flat):
    facts = flat(
        make_harvest_row(MT3, ha=0, t=6),
        make_harvest_row(MT2, ha=1, t=2),
        make_harvest_row(MT1, ha=4, t=2),
        make_harvest_row(PR, t=0),
    )
    result = production.top_producers_per_state(facts, n=2).drop("produto", "ano")
    assert_rows(result, ("MT", 1, MT3, 6, 0, None, 0.6), ("MT", 2, MT1, 2, 4, 0.5, 0.2))


def test_drilldown_computes_share_of_parent_at_each_level(flat):
    facts = flat(
        make_harvest_row(MT1, ha=1, t=6),
        make_harvest_row(MT2, ha=1),
        make_harvest_row(PR, ha=2, t=2),
        make_harvest_row(RS, t=0),
    )
    facts = facts.replace("CO", None, "regiao")
    assert_rows(
        dashboard.geography_drilldown(facts).drop("ano"),
        ("country", None, None, None, 8, 4, 2.0, None),
        ("municipality", None, "MT", MT1, 6, 1, 6.0, 1.0),
        ("municipality", None, "MT", MT2, None, 1, None, None),
        ("municipality", "S", "PR", PR, 2, 2, 1.0, 1.0),
        ("municipality", "S", "RS", RS, 0, None, None, None),
        ("region", None, None, None, 6, 2, 3.0, 0.75),
        ("region", "S", None, None, 2, 2, 1.0, 0.25),
        ("state", None, "MT", None, 6, 2, 3.0, 1.0),
        ("state", "S", "PR", None, 2, 2, 1.0, 1.0),
        ("state", "S", "RS", None, 0, None, None, 0.0),
    )


def test_coverage_counts_names_and_codes_separately_and_zero_as_non_missing(flat):
    facts = flat(
        make_harvest_row(MT1, t=0),
        make_harvest_row(MT2),
        make_harvest_row(PR, t=1),
        make_harvest_row(PR, 2021, name="Renamed", t=1),
    )
    assert_rows(dashboard.coverage(facts), (4, 2, 3, 1, 2, 25.0))
    assert_rows(dashboard.coverage(flat()), (0, 0, 0, 0, 0, None))


def test_account_kpis_deduplicate_grants_and_match_states_exactly(spark, flat):
    grants = [
        ("ana", "MT"),
        ("ana", "MT"),
        ("ana", "PR"),
        ("Ana", "PR"),
        ("rui", "mt"),
        ("rui", None),
        (None, "MT"),
    ]
    facts = flat(make_harvest_row(MT1, ha=2, t=9), make_harvest_row(PR, ha=1))
    result = dashboard.kpis_per_account(
        facts, make_df(spark, "usuario string, uf string", grants)
    )
    assert_rows(
        result,
        ("Ana", 2020, 1, None, None, 1, None, None),
        ("ana", 2020, 2, 9, None, 3, None, 3.0),
    )


def test_yield_benchmark_is_90th_percentile_of_peers(flat):
    peers = [make_harvest_row(MT1 + n, ha=2, t=2 * (n + 1)) for n in range(11)]
    facts = flat(
        *peers,
        make_harvest_row(MT1 + 20, ha=0, t=9),
        make_harvest_row(MT1 + 21, ha=5),
        make_harvest_row(PR, ha=4, t=0),
    )
    result = productivity.yield_benchmark(facts).drop("uf", "produto", "ano")
    assert_rows(
        result.filter(f"cod_municipio NOT BETWEEN {MT2} AND {MT1 + 8}"),
        (PR, 0.0, 1, 0.0, 0.0, 0.0),
        (MT1, 1.0, 11, 6.0, 10.0, 18.0),
        (MT1 + 9, 10.0, 11, 6.0, 10.0, 0.0),
        (MT1 + 10, 11.0, 11, 6.0, 10.0, 0.0),
    )


def test_yield_change_spans_year_gaps_and_is_null_after_zero_yield(flat):
    facts = flat(
        make_harvest_row(PR, 2016, ha=2, t=4),
        make_harvest_row(PR, 2019, ha=1, t=0),
        make_harvest_row(PR, ha=1, t=3),
        make_harvest_row(PR, 2021, ha=1),
    )
    assert_rows(
        productivity.municipality_productivity(facts).drop("cod_municipio"),
        (2016, 2, 2.0, None, None),
        (2019, 1, 0.0, 2016, -100.0),
        (2020, 1, 3.0, 2019, None),
        (2021, 1, None, 2020, None),
    )


def test_crop_failure_requires_three_recent_years_and_yield_below_70_percent_of_baseline(
    flat,
):
    baseline_years = {
        MT1: (2015, 2017, 2019),
        MT2: (2015, 2017, 2019),
        MT3: (2014, 2017, 2019),
    }
    history = (
        make_harvest_row(code, year, ha=10, t=100)
        for code, years in baseline_years.items()
        for year in years
    )
    facts = flat(
        *history,
        make_harvest_row(MT1, ha=10, t=70),
        make_harvest_row(MT2, ha=10, t=69),
        make_harvest_row(MT3, ha=10, t=1),
    )
    assert_rows(
        productivity.crop_failure_years(facts), (MT2, "Soja", 2020, 6.9, 3, 10.0, 31.0)
    )


def test_relative_yield_decomposes_into_crop_mix_and_efficiency(flat):
    facts = flat(
        make_harvest_row(MT1, ha=1, t=3),
        make_harvest_row(PR, ha=1, t=1),
        make_harvest_row(PR, crop="Milho", ha=2, t=16),
        make_harvest_row(RS, ha=9),
    )
    result = productivity.yield_mix_vs_efficiency(facts).drop("ano")
    assert_rows(
        result, ("MT", 3.0, 5.0, 2.0, 0.4, 1.5), ("PR", 17 / 3, 5.0, 6.0, 1.2, 17 / 18)
    )


def test_yield_trends_require_three_years_and_use_median_pairwise_slope(flat):
    yields = {
        MT1: {2000: 1, 2001: 2, 2002: 2, 2003: 5},
        MT2: {2000: 3, 2004: 3, 2005: 3},
        MT3: {2000: 1, 2001: 2, 2002: None},
    }
    facts = flat(
        *(
            make_harvest_row(code, year, ha=1, t=t)
            for code, series in yields.items()
            for year, t in series.items()
        )
    )
    assert_rows(
        fit_yield_trends(facts).drop("produto"),
        (MT1, 4, 1.2, 0.9**0.5, 7 / 6),
        (MT2, 3, 0.0, 0.0, 0.0),
    )


def test_price_per_tonne_treats_null_measures_as_zero(flat):
    facts = flat(
        make_harvest_row(MT1, t=10, value=4),
        make_harvest_row(MT2, value=1),
        make_harvest_row(PR, 2021, value=7),
        make_harvest_row(PR, 2022, t=4, value=3),
    )
    assert_rows(
        prices.price_per_tonne(facts),
        (2020, 500.0, 0.0),
        (2021, None, None),
        (2022, 750.0, 50.0),
    )


def test_price_and_volume_indices_chain_across_year_gaps(flat):
    series = {2016: (10, 10), 2017: (20, 60), 2018: (0, 5), 2019: (4, 4), 2020: (2, 3)}
    facts = flat(
        *(make_harvest_row(PR, year, t=t, value=v) for year, (t, v) in series.items()),
        make_harvest_row(PR, crop="Milho", t=9, value=9),
    )
    indices = prices.price_volume_indices(facts).drop("uf")
    assert_rows(
        indices, (2017, 1, 2.0, 3.0, 6.0, 2.0, 3.0), (2020, 1, 0.5, 1.5, 0.75, 1.0, 4.5)
    )


def test_area_loss_streak_ends_on_null_or_zero_loss(flat):
    harvested_by_year = {
        2014: 9,
        2015: 7,
        2016: None,
        2017: 5,
        2018: 10,
        2019: 0,
        2020: 5,
    }
    streaks = area_loss.area_loss_streaks(
        flat(
            *(
                make_harvest_row(PR, year, planted=10, ha=ha)
                for year, ha in harvested_by_year.items()
            )
        )
    )
    assert_rows(
        streaks.drop("cod_municipio", "produto"),
        (2014, 2015, 2, 4, 20.0),
        (2019, 2020, 2, 15, 75.0),
    )


def test_concentration_counts_only_places_with_positive_production(flat):
    facts = flat(
        make_harvest_row(MT1, t=3),
        make_harvest_row(MT2, t=1),
        make_harvest_row(MT3, t=0),
        make_harvest_row(PR),
        make_harvest_row(PR, 2021, t=5),
    )
    result = concentration.concentration_by_crop_year(facts, top=1).drop("produto")
    assert_rows(result, (2020, 2, 4, 0.75, 1, 0.25), (2021, 1, 5, 1.0, 1, 0.0))


def test_production_change_decomposes_into_entering_exiting_and_continuing_producers(
    spark,
):
    tonnes = {MT1: (5, 8), MT2: (0, 4), MT3: (2, None), PR: (None, 0)}
    harvests = [
        make_harvest_row(code, year, t=t)
        for code, pair in tonnes.items()
        for year, t in zip((2020, 2021), pair)
    ]
    star = make_star(spark, [*harvests, make_harvest_row(MT1, 2023, t=1)])
    assert_rows(growth.producer_entry_exit(star), ("Soja", 2021, 1, 1, 1, 4, 2, 3))


def test_leading_crop_ties_are_broken_by_name(flat):
    previous_rows = (
        make_harvest_row(code, planted=planted)
        for code, planted in {MT1: 5, MT2: 5, MT3: 0}.items()
    )
    current_rows = (make_harvest_row(code, 2021, planted=5) for code in (MT1, MT2, MT3))
    transitions = growth.leading_crop_transitions(
        flat(
            *previous_rows,
            *current_rows,
            make_harvest_row(MT1, 2021, "Milho", planted=5),
        )
    )
    assert_rows(
        transitions, (2021, "Soja", "Milho", 1, 0.5), (2021, "Soja", "Soja", 1, 0.5)
    )
