"""Check that the synthetic panel follows the configured distributions and is ingested without data loss."""

import pandas as pd
import pytest
from pytest import approx

from cropstar.operators.cells import build_cells
from cropstar.schema import (
    HARVESTED_AREA,
    MEASURES,
    PLANTED_AREA,
    RECORD_KEY,
    TONNES,
    PRODUCTION_VALUE,
)
from cropstar.sources import queries, sample
from tests.support import collect_sorted_rows


def test_sample_is_fully_ingested_and_matches_configured_distributions(
    spark, tables, duck
):
    records = queries.generate_sample(spark, tables)
    cells = build_cells(records).toPandas().astype(dict.fromkeys(MEASURES, float))
    codes = {
        code
        for (code,) in duck.sql("SELECT cod_municipio FROM dim_municipio").fetchall()
    }
    assert set(cells.cod_local) == codes
    assert (
        records.select(*RECORD_KEY).distinct().count()
        == records.count()
        == 4 * len(cells)
    )
    assert len(cells) / (len(codes) * 6 * 3) == approx(0.75, abs=0.03)
    assert cells[PLANTED_AREA].between(*sample.PLANTED_HECTARES_RANGE).all()
    for numerator, denominator, bounds in [
        (HARVESTED_AREA, PLANTED_AREA, sample.HARVESTED_FRACTION_RANGE),
        (TONNES, HARVESTED_AREA, sample.TONNES_PER_HECTARE_RANGE),
        (PRODUCTION_VALUE, TONNES, sample.VALUE_PER_TONNE_RANGE),
    ]:
        ratio = cells[numerator] / cells[denominator]
        assert (ratio.min(), ratio.max(), ratio.mean()) == approx(
            (*bounds, sum(bounds) / 2), rel=0.015
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    places = sample.generate_sample_places(spark, 7)
    assert collect_sorted_rows(places)[-3:] == [
        (5100001, "Município 01"),
        (5100002, "Município 07"),
        (5200001, "Município 04"),
    ]
    records = collect_sorted_rows(sample.generate_sample_records(places))
    assert records == collect_sorted_rows(
        sample.generate_sample_records(places.repartition(3))
    )
    assert records != collect_sorted_rows(
        sample.generate_sample_records(places, seed=1)
    )
    with pytest.raises(ValueError):
        sample.generate_sample_places(spark, 600_000)


def test_inject_dirty_rows_adds_only_markers_and_duplicates_at_configured_rates(
    spark, tables
):
    original_df = pd.read_parquet(f"{tables}/observations.parquet")
    dirty_df = queries.inject_dirty_rows(spark, tables).toArrow().to_pandas()
    assert len(dirty_df) / len(original_df) == approx(1.01, abs=0.003)
    before, after = (
        df.drop_duplicates().set_index(list(RECORD_KEY)).sort_index()
        for df in (original_df, dirty_df)
    )
    assert after.drop(columns="v").equals(before.drop(columns="v"))
    is_changed = after.v.fillna("") != before.v.fillna("")
    assert set(after.v[is_changed]) == set(sample.SAMPLE_MARKERS)
    assert is_changed[~before.v.isin(sample.SAMPLE_MARKERS)].mean() == approx(
        0.03, abs=0.004
    )
