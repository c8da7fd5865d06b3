"""Tests for entity resolution across municipality codes and names. All municipalities are synthetic."""

from cropstar.quality.identity import link_municipalities
from cropstar.quality.queries import link_recoded_municipalities
from tests.odd_rows import TONNES
from tests.support import make_records_df, collect_sorted_rows, make_star

# (code, name, years, stored in the warehouse, expected place code, expected link type)
MUNICIPALITY_HISTORIES = [
    (5100001, "São João", range(2000, 2005), True, 5100004, "recoded"),
    (5100002, "SAO JOAO", range(2005, 2010), True, 5100004, "recoded"),
    (5100003, "São João", range(2010, 2015), True, 5100004, "recoded"),
    (5100004, "São João", range(2015, 2017), False, 5100004, "renamed"),
    (5100004, "Joanópolis", range(2017, 2020), False, 5100004, "current"),
    (5200010, "Moved", range(2000, 2005), True, 1700010, "recoded"),
    (1700010, "Moved", range(2005, 2010), True, 1700010, "current"),
    (4100020, "Far apart", range(2000, 2005), True, 4100020, "current"),
    (4300021, "Far apart", range(2005, 2010), True, 4300021, "current"),
    (4100030, "Side by side", range(2000, 2020), True, 4100030, "current"),
    (4100031, "Side by side", range(2003, 2004), True, 4100031, "current"),
    (4100040, "Split", range(2000, 2005), True, 4100040, "current"),
    (4100041, "Split", range(2005, 2010), True, 4100041, "current"),
    (4100042, "Split", range(2005, 2010), True, 4100042, "current"),
    (2300050, "Typo", range(2000, 2020), True, 2300050, "current"),
    (2300051, "Typo", range(2003, 2004), False, 2300050, "mistyped"),
    (9900050, "Typo", range(2004, 2005), False, 2300050, "mistyped"),
    (2600050, "Same digits", range(2000, 2020), True, 2600050, "current"),
    (9900050, "Same digits", range(2004, 2005), False, 2600050, "mistyped"),
    (3300060, "Pause", range(1994, 1997), True, 3300061, "recoded"),
    (3300061, "Pause", range(1999, 2004), True, 3300061, "current"),
    (51, "Mato Grosso", range(2020, 2021), False, None, "unresolved"),
    (9900070, "Nowhere", range(2000, 2003), False, None, "unresolved"),
]


def test_linking_recovers_known_histories_without_merging_distinct_same_name_municipalities(
    spark,
):
    yearly_rows = [
        (code, name, year, is_stored)
        for code, name, years, is_stored, *_ in MUNICIPALITY_HISTORIES
        for year in years
    ]
    facts = [
        (code, name, "Soja", year, 1, 1, 1, 1)
        for code, name, year, is_stored in yearly_rows
        if is_stored
    ]
    raw_records = [
        (str(code), name, TONNES, str(year), "Soja", "1")
        for code, name, year, is_stored in yearly_rows
        if not is_stored
    ]
    raw_records += [("5100004", None, TONNES, "2020", "Soja", "1")]
    links_df = link_municipalities(
        make_records_df(spark, raw_records), make_star(spark, facts).flat()
    )
    expected = sorted(
        (code, name, place_code, link_type)
        for code, name, _, _, place_code, link_type in MUNICIPALITY_HISTORIES
    )
    assert (
        collect_sorted_rows(
            links_df, "cod_municipio", "municipio", "place_code", "link"
        )
        == expected
    )
    assert set(
        collect_sorted_rows(links_df.where("place_code = 5100004"), "place_name")
    ) == {("Joanópolis",)}


def test_linking_uses_planted_area_when_names_are_inconclusive(spark):
    # (old code, old name, new code, new name, old soy and corn hectares, new soy and corn hectares)
    matching_pairs = [
        (5100001, "Plain", 5100011, "Plain", (5, 5), (5, 5)),
        (5100002, "Twin", 5100013, "Twin", (100, 900), (110, 880)),
        (5100003, "Twin", 5100012, "Twin", (4000, 20), (4100, 22)),
        (5100004, "Old name", 5100014, "Quite another", (300, 7000), (310, 7200)),
    ]
    unrelated_pairs = [(5100005, "Gone", 5100015, "Newcomer", (50, 60_000), (52, 1))]
    unrelated_pairs += [
        (4100001, "No change in this state", 4100011, "Lookalike", (70, 70), (70, 70))
    ]
    facts = [
        (code, name, crop, year, area, area, 1, 1)
        for old_code, old_name, new_code, new_name, old_areas, new_areas in matching_pairs
        + unrelated_pairs
        for code, name, year, areas in (
            (old_code, old_name, 1999, old_areas),
            (new_code, new_name, 2000, new_areas),
        )
        for crop, area in zip(("Soja", "Milho"), areas)
    ]
    recoded_df = link_municipalities(None, make_star(spark, facts).flat()).where(
        "link = 'recoded'"
    )
    assert collect_sorted_rows(recoded_df, "cod_municipio", "place_code") == [
        (old_code, new_code) for old_code, _, new_code, *_ in matching_pairs
    ]


def test_each_valid_code_maps_to_one_place_with_one_current_row(spark, tables):
    links_pdf = link_recoded_municipalities(spark, tables).toPandas()
    assert (links_pdf.place_code.isna() == (links_pdf.link == "unresolved")).all()
    assert (
        links_pdf[~links_pdf.link.isin(["mistyped", "unresolved"])]
        .groupby("cod_municipio")
        .place_code.nunique()
        == 1
    ).all()
    assert (
        (links_pdf.link == "current").groupby(links_pdf.place_code).sum() == 1
    ).all()
    assert {"renamed", "mistyped"} <= set(links_pdf.link)
