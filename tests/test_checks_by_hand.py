"""Tests for null handling, ties and thresholds in the data quality checks, using hand-computed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal

from cropstar.operators.cells import build_cells
from cropstar.quality import identity, reconcile, records, warehouse
from cropstar.sources.tables import SCHEMAS
from tests.odd_rows import HARVESTED, TONNES
from tests.support import (
    assert_rows,
    make_df,
    make_harvest_row,
    make_records_df,
    make_star,
    with_orphan_facts,
)

MT1 = 5100001
MT2 = 5100002
MT3 = 5100003
PR = 4100001
RS = 4300001


def record(
    code: int,
    value: str | None,
    variable: str = TONNES,
    year: int = 2020,
    name: str = "P",
) -> tuple:
    return (str(code), name, variable, str(year), "Soja", value)


def test_orphan_fact_is_counted_once_per_unmatched_dimension(spark):
    star = with_orphan_facts(
        make_star(spark, [make_harvest_row(MT1)]), (9, 9, 1, None), (8, 1, 1, 5)
    )
    assert_rows(
        warehouse.orphan_counts(star), ("municipio", 2), ("produto", 1), ("tempo", 0)
    )
    assert_rows(
        warehouse.orphan_counts(make_star(spark, [])),
        ("municipio", 0),
        ("produto", 0),
        ("tempo", 0),
    )


def test_missing_tonnes_count_includes_unmatched_municipalities_and_excludes_zero(
    spark,
):
    star = with_orphan_facts(
        make_star(
            spark, [make_harvest_row(MT1, t=0), make_harvest_row(MT1, 2021, t=1)]
        ),
        (9, 1, 1, None),
        (1, 9, 1, None),
    )
    assert_rows(
        warehouse.count_missing_by_year_product(star),
        (2020, "Soja", 2, 1, 50.0),
        (2021, "Soja", 1, 0, 0.0),
    )


def test_reconciliation_uses_latest_control_total_with_inclusive_two_percent_tolerance(
    spark,
):
    initial_date = date(2024, 1, 1)
    revision_date = date(2024, 6, 1)
    tonnes_by_year = {2015: 102, 2016: 102.01, 2017: 5, 2018: 0, 2019: None}
    published = [
        (2015, 900, initial_date),
        (2015, 100, revision_date),
        (2015, 100, revision_date),
        (2016, 100, initial_date),
        (2016, 90, initial_date),
    ]
    published += [
        (2016, None, initial_date),
        (2017, 5, initial_date),
        (2017, None, revision_date),
        (2018, 0, initial_date),
        (2020, 7, initial_date),
    ]
    star = make_star(
        spark, [make_harvest_row(PR, year, t=t) for year, t in tonnes_by_year.items()]
    )
    control_totals_df = make_df(
        spark, SCHEMAS["control_totals"], [(PR, *row) for row in published]
    )
    assert_rows(
        reconcile.reconcile_control_totals(star, control_totals_df).drop(
            "cod_municipio"
        ),
        (2015, 102, 100, 0.02, "ok"),
        (2016, Decimal("102.01"), 100, 0.0201, "differs"),
        (2017, 5, None, None, "no_expected"),
        (2018, 0, 0, None, "ok"),
        (2019, None, None, None, "no_actual"),
        (2020, None, 7, None, "no_actual"),
    )


def test_harvest_diff_detects_any_changed_sum_and_distinguishes_null_from_zero(spark):
    old_star = make_star(
        spark,
        [
            make_harvest_row(MT1, t=3),
            make_harvest_row(MT2, t=4),
            make_harvest_row(MT3),
            make_harvest_row(PR, t=1),
        ],
    )
    new_rows = [
        make_harvest_row(RS),
        make_harvest_row(MT3),
        make_harvest_row(MT2, t=4, value=0),
        make_harvest_row(MT1, t=1),
        make_harvest_row(MT1, name="Renamed", t=2),
    ]
    changes_df = reconcile.diff_harvests(
        old_star.flat(), make_star(spark, new_rows).flat()
    ).drop("produto", "ano")
    assert_rows(
        changes_df,
        (PR, "removed", 1, None),
        (RS, "added", None, None),
        (MT2, "revised", 4, 4),
    )


def test_outlier_detection_requires_ten_facts_and_nonzero_mad(spark):
    # The yields have a median of 8 and a median absolute deviation (MAD) of 1 on a log2 scale.
    yields = [4, 4, 4, 8, 8, 8, 16, 16, 256, 512]
    tonnes_by_year = {2020: yields, 2021: [*yields[1:], 0], 2022: [8] * 9 + [512]}
    facts = [
        make_harvest_row(MT1 + n, year, ha=1, t=t)
        for year, tonnes in tonnes_by_year.items()
        for n, t in enumerate(tonnes)
    ]
    assert_rows(
        warehouse.detect_yield_outliers(make_star(spark, facts)),
        (10, "Soja", 2020, 512.0, 8.0, 6 / 1.4826),
    )


def test_panel_gaps_are_bounded_by_reported_years_and_zero_counts_as_reported(spark):
    tonnes_by_year = {
        2010: None,
        2011: 1,
        2013: None,
        2015: 0,
        2016: 2,
        2018: 2,
        2020: None,
    }
    gaps_df = warehouse.find_panel_gaps(
        make_star(
            spark,
            [make_harvest_row(PR, year, t=t) for year, t in tonnes_by_year.items()],
        ).flat()
    )
    assert_rows(
        gaps_df.drop("cod_municipio", "produto"), (2012, 2014, 3, 1), (2017, 2017, 1, 0)
    )


def test_missing_tonnes_are_estimated_from_state_with_country_fallback(spark):
    facts = [
        make_harvest_row(MT1, ha=3),
        make_harvest_row(PR, ha=3),
        make_harvest_row(MT2, ha=2, t=8),
        make_harvest_row(MT3, ha=2, t=0),
    ]
    facts += [
        make_harvest_row(RS, ha=1, t=12),
        make_harvest_row(MT1, 2021, ha=3),
        make_harvest_row(MT2, 2021, ha=0, t=5),
    ]
    estimates_df = warehouse.estimate_missing_tonnes(
        make_star(spark, facts).flat()
    ).drop("produto")
    assert_rows(
        estimates_df,
        (1, 2020, "state", 2, 6.0),
        (1, 2021, "none", 0, None),
        (2, 2020, "country", 3, 12.0),
    )


def test_shared_municipality_names_require_exact_match(spark):
    star = make_star(
        spark,
        [
            make_harvest_row(MT1, t=2),
            make_harvest_row(MT1, 2021, t=3),
            make_harvest_row(MT2, t=4),
            make_harvest_row(PR),
            make_harvest_row(RS, name="p"),
        ],
    )
    assert_rows(
        warehouse.find_shared_municipality_names(star.places, star.facts),
        ("P", 3, 2, 9, 5),
    )


def test_vintage_uses_latest_value_as_of_utc_month_end(spark):
    march, april, june = datetime(2025, 3, 31, 23, tzinfo=UTC), *(
        datetime(2025, n, 1, tzinfo=UTC) for n in (4, 6)
    )
    observations = [
        ("b", MT1, "9", march),
        ("a", MT1, "5", march),
        ("c", MT2, "2", april),
        ("d", MT1, "X", june),
    ]
    observations += [("e", MT2, "-", june), ("f", 9900001, "7", march)]
    records_df = make_df(
        spark,
        SCHEMAS["observations"],
        [
            (file, 1, *record(code, value), fetched_at)
            for file, code, value, fetched_at in observations * 2
        ],
    )
    vintages_df = records.compute_production_vintages(records_df).drop("produto", "ano")
    assert_rows(
        vintages_df,
        (date(2025, 3, 1), 1, 5),
        (date(2025, 4, 1), 2, 7),
        (date(2025, 6, 1), 2, None),
    )


def test_value_kind_counts_are_case_sensitive_and_deduplicated(spark):
    values = ["0.0", "7", " - ", "..", "...", "X", None, "", "nan", "x", "NaN"]
    records_df = make_records_df(
        spark,
        [*(record(MT1 + n, value) for n, value in enumerate(values)), record(MT1, "5")],
    )
    expected_counts = {
        "blank": 3,
        "dash": 1,
        "junk": 2,
        "not_applicable": 1,
        "not_available": 1,
        "number": 1,
        "withheld": 1,
        "zero": 1,
    }
    assert_rows(
        records.count_value_kinds(records_df).select("kind", "n"),
        *expected_counts.items()
    )


def test_duplicate_conflicts_compare_parsed_values_and_treat_markers_as_equal(spark):
    values_by_code = {MT1: ["12", "12.0"], MT2: ["-", "X"], MT3: ["X", "3", "-", "5"]}
    records_df = make_records_df(
        spark,
        [
            record(code, value)
            for code, values in values_by_code.items()
            for value in values
        ],
    )
    conflicts_df = records.find_conflicting_duplicates(
        records_df.union(records_df)
    ).drop("ano", "produto", "campo")
    assert_rows(conflicts_df, (MT3, 4, 1, 3, None, 3, 5))


def test_published_yield_check_has_inclusive_one_kg_per_ha_tolerance(spark):
    published = [(MT1, "2501"), (MT2, "2501.01"), (MT3, "-"), (MT3, "2500")]
    rows = [record(code, value, records.PUBLISHED_YIELD) for code, value in published]
    rows += [
        record(code, *measure)
        for code in (MT1, MT2, MT3)
        for measure in (("5", TONNES), ("2", HARVESTED))
    ]
    result_df = records.check_published_yields(make_records_df(spark, rows)).select(
        "cod_local", "computed_kg_ha", "agrees"
    )
    assert_rows(result_df, (MT1, 2500.0, True), (MT2, 2500.0, False))


def test_name_history_starts_new_version_for_reverted_name_but_not_for_gap(spark):
    names_by_year = {2015: "Alfa", 2018: "Alfa", 2019: "Beta", 2020: "Alfa"}
    cells_df = build_cells(
        make_records_df(
            spark,
            [
                record(PR, "1", year=year, name=name)
                for year, name in names_by_year.items()
            ],
        )
    )
    history_df = identity.build_name_history(cells_df).drop("cod_local")
    assert_rows(
        history_df,
        (1, "Alfa", 2015, 2018, False),
        (2, "Beta", 2019, 2019, False),
        (3, "Alfa", 2020, 2020, True),
    )
