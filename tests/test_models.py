"""Validate the models against brute-force results, optimality conditions and held-out years."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pytest import approx

from cropstar.crosscheck import load_sql
from cropstar.models import crop_mix, forecast, queries, trends
from cropstar.models.neighbours import NeighbourSearch
from cropstar.schema import HARVESTED_AREA, PLANTED_AREA, TONNES
from cropstar.sources.tables import read_flat
from tests.support import assert_same_rows, make_df, collect_sorted_rows, make_star


@pytest.fixture(scope="module")
def mixes(duck) -> pd.DataFrame:
    facts = duck.sql(load_sql("operators/flat")).df().query(f"{PLANTED_AREA} > 0")
    areas = facts.pivot_table(
        PLANTED_AREA, "cod_municipio", "produto", "sum", fill_value=0
    )
    return areas.div(areas.sum(axis=1), axis=0)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def huber_loss(residuals) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.25, abs_residuals**2 / 2, 0.25 * (abs_residuals - 0.125)
    ).mean()


def test_robust_trend_minimises_huber_loss(spark, tables, duck):
    facts = duck.sql(f"""SELECT produto, ano, ln({TONNES} / {HARVESTED_AREA}) AS y
            FROM fato_producao JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
            WHERE {TONNES} > 0 AND {HARVESTED_AREA} > 0""").df()
    fits_by_crop = {
        row.produto: row
        for row in queries.robust_crop_yield_trend(spark, tables).collect()
    }
    for crop, rows in facts.groupby("produto"):
        fit = fits_by_crop.pop(crop)
        years = rows.ano - rows.ano.min()
        weights = None
        for _ in range(60):
            residuals = rows.y - np.polyval(
                np.polyfit(years, rows.y, 1, w=weights), years
            )
            weights = np.maximum(np.abs(residuals), 0.25) ** -0.5
        assert (fit.n_rows, fit.base_year) == (len(rows), rows.ano.min())
        assert fit.mean_loss == approx(
            huber_loss(rows.y - fit.level - fit.growth * years), abs=1e-12
        )
        assert fit.mean_loss == approx(huber_loss(residuals), abs=1e-10)
    assert not fits_by_crop


def test_robust_trend_limits_influence_of_unit_error_outlier(spark):
    inliers = [
        (5100001 + n, "A", "Soja", 2000 + n % 2, 1, 1, 2 ** (n % 2), 1)
        for n in range(100)
    ]
    edge_cases = [
        (5200001, "B", "Soja", 2001, 1, 1, 2000, 1),
        (5200001, "B", "One year", 2001, 1, 1, 1, 1),
    ]
    (fit,) = trends.fit_robust_crop_yield_trend(
        make_star(spark, inliers + edge_cases)
    ).collect()
    assert (fit.level, fit.growth) == approx((0, np.log(2) + 0.25 / 50), abs=1e-9)


def test_fixed_effects_residuals_sum_to_zero_per_place_and_year(spark, tables):
    fitted = queries.place_and_year_effects(spark, tables).toPandas()
    residuals = np.log(fitted.rendimento_t_ha / fitted.expected_t_ha)
    assert len(fitted) > 1000
    for column in (fitted.cod_municipio, fitted.ano):
        assert residuals.groupby([fitted.produto, column]).sum().abs().max() < 1e-9


def test_fixed_effects_match_least_squares_on_disconnected_panel(spark, tmp_path):
    cells = [
        (1, 2000, 2),
        (1, 2001, 3),
        (2, 2000, 5),
        (2, 2001, 4),
        (2, 2002, 9),
        (3, 2010, 1),
        (3, 2011, 7),
    ]
    cells += [(4, 2020, 6), (5, 2002, 8)]
    panel = [
        (5100000 + place, "A", "Soja", year, 1, 1, tonnes, 1)
        for place, year, tonnes in cells
    ]
    panel += [(5100001, "A", "Trigo", 2001, 1, 1, 3, 1)]
    effects = trends.fit_place_and_year_effects(make_star(spark, panel).flat())
    design_matrix = pd.get_dummies(
        pd.DataFrame(cells).iloc[:, :2].astype(str)
    ).to_numpy(float)
    expected = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log([tonnes for *_, tonnes in cells]))[0]
    )
    assert [row[-1] for row in collect_sorted_rows(effects.fitted)] == approx(
        [*expected, 3]
    )
    effects.write(str(tmp_path))
    place_effects, year_effects = (
        spark.read.parquet(f"{tmp_path}/{name}_effects") for name in ("place", "year")
    )
    joined = (
        effects.fitted.join(place_effects, ["produto", "cod_municipio"])
        .join(year_effects, ["produto", "ano"])
        .toPandas()
    )
    assert np.exp(joined.place_effect + joined.year_effect).tolist() == approx(
        joined.expected_t_ha.tolist()
    )


def test_crop_combinations_min_support_is_inclusive(spark):
    baskets = [["A", "B"]] * 3 + [["A", "C"]] * 2 + [["A"]] * 55
    panel = [
        (5100001 + n, "P", crop, 2020, 1, 1, 1, 1)
        for n, basket in enumerate(baskets)
        for crop in basket
    ]
    itemsets = collect_sorted_rows(
        crop_mix.crop_combinations(make_star(spark, panel).flat()), "crops", "n_baskets"
    )
    assert itemsets == [("A", 60), ("A | B", 3), ("B", 3)]


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, tables, mixes):
    members = (
        queries.crop_mix_clusters(spark, tables)
        .toPandas()
        .set_index("cod_municipio")
        .loc[mixes.index]
    )
    means = mixes.groupby(members.cluster).transform("mean")
    assert members.distance.tolist() == approx(
        np.linalg.norm(mixes - means, axis=1).tolist(), abs=1e-9
    )
    assert set(members.cluster) == set(range(6))

    def compute_kmeans_inertia(seed: int) -> float:
        centroids = mixes.sample(6, random_state=seed)
        for _ in range(30):
            distances = pairwise_distances(mixes.to_numpy(), centroids.to_numpy())
            centroids = mixes.groupby(distances.argmin(axis=1)).mean()
        return (distances.min(axis=1) ** 2).sum()

    assert (members.distance**2).sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(20))
    )
    repartitioned_result = crop_mix.cluster_crop_mixes(
        read_flat(spark, tables).repartition(7)
    )
    assert collect_sorted_rows(
        repartitioned_result.members, "cod_municipio", "cluster"
    ) == list(members.cluster.items())


@pytest.mark.parametrize("reach, least_recall", [(1.0, 1.0), (0.5, 0.95)])
def test_multilevel_neighbour_search_recall_against_brute_force(
    spark, reach, least_recall
):
    points = np.random.default_rng(3).dirichlet(np.full(8, 0.4), size=1500)
    search = NeighbourSearch(
        k=6, reach=reach, typical_cell=20, largest_cell=120, most_pivots=12, shard=400
    )
    neighbours = search.run(
        make_df(spark, "id bigint, mix array<double>", enumerate(points.tolist()))
    ).toPandas()
    distances = pairwise_distances(points, points)
    assert (
        len(neighbours.drop_duplicates(["id", "neighbour"]))
        == len(neighbours)
        == 6 * len(points)
    )
    assert neighbours.distance.tolist() == approx(
        distances[neighbours.id, neighbours.neighbour].tolist(), abs=1e-12
    )
    assert (
        neighbours.distance <= np.sort(distances)[neighbours.id, 5] + 1e-9
    ).mean() >= least_recall


def test_peers_are_nearest_neighbours_excluding_self(spark, tables, mixes):
    peers = (
        queries.approx_peer_municipalities(spark, tables)
        .toPandas()
        .sort_values(["cod_municipio", "position"])
    )
    nearest_distances = np.sort(pairwise_distances(mixes.to_numpy(), mixes.to_numpy()))[
        :, 1:6
    ]
    mix_differences = (
        mixes.loc[peers.cod_municipio].to_numpy()
        - mixes.loc[peers.peer_code].to_numpy()
    )
    assert (peers.cod_municipio != peers.peer_code).all()
    assert peers.distance.tolist() == approx(
        nearest_distances.ravel().tolist(), abs=1e-9
    )
    assert peers.distance.tolist() == approx(
        np.linalg.norm(mix_differences, axis=1).tolist(), abs=1e-9
    )


def test_peers_are_exact_when_input_exceeds_max_cell_size(spark):
    shares = np.random.default_rng(4).dirichlet(
        np.full(4, 0.5), size=2 * NeighbourSearch.largest_cell
    )
    areas = np.ceil(shares * 100_000)
    panel = [
        (5100000 + n, "P", str(crop), 2020, area, 1, 1, 1)
        for (n, crop), area in np.ndenumerate(areas)
    ]
    peers = crop_mix.find_peer_municipalities(make_star(spark, panel).flat()).toPandas()
    mixes = areas / areas.sum(axis=1, keepdims=True)
    nearest_distances = [
        np.sort(np.linalg.norm(mixes - mix, axis=1))[1:6] for mix in mixes
    ]
    assert peers.sort_values(["cod_municipio", "position"]).distance.tolist() == approx(
        np.ravel(nearest_distances), abs=1e-9
    )


def test_rare_crop_mixes_form_separate_clusters_in_imbalanced_data(spark):
    crop = (
        when(col("id") < 100, col("id") % 5)
        .otherwise(5)
        .cast("string")
        .alias("produto")
    )
    flat_df = spark.range(200_100).select(
        col("id").alias("cod_municipio"), crop, lit(Decimal(7)).alias(PLANTED_AREA)
    )
    clusters = (
        crop_mix.cluster_crop_mixes(flat_df)
        .members.groupBy("cluster")
        .agg(count("*"), F.max("distance"))
    )
    assert collect_sorted_rows(clusters.drop("cluster")) == [(20, 0)] * 5 + [
        (200_000, 0)
    ]


def test_identical_crop_mixes_are_peers_and_share_a_cluster(spark):
    panel = [(5100001 + n, "P", "Soja", 2020, n + 0.1, 1, 1, 1) for n in range(200)]
    flat_df = make_star(
        spark, [*panel, (4100001, "Q", "Trigo", 2020, 1, 1, 1, 1)]
    ).flat()
    peers = (
        crop_mix.find_peer_municipalities(flat_df)
        .where("peer_code != cod_municipio")
        .drop("position")
        .distinct()
    )
    assert collect_sorted_rows(peers.groupBy("distance").count()) == [
        (0, 1000),
        (approx(2**0.5), 5),
    ]
    profiles = crop_mix.cluster_crop_mixes(flat_df)
    assert sorted(
        collect_sorted_rows(
            profiles.members.groupBy("cluster", "distance").count(), "count"
        )
    ) == [(1,), (200,)]
    assert collect_sorted_rows(profiles.mean_mixes.where("share = 1"), "produto") == [
        ("Soja",),
        ("Trigo",),
    ]


def test_forecast_beats_crop_average_baseline_without_target_leakage(spark, tables):
    result = queries.yield_forecast(spark, tables)
    predictions = result.toPandas()
    errors = (
        np.log(
            predictions[["predicted_t_ha", "baseline_t_ha"]].div(
                predictions.actual_t_ha, axis=0
            )
        )
        .abs()
        .mean()
    )
    assert errors.predicted_t_ha < 0.7 * errors.baseline_t_ha
    masked_tonnes = when(
        (col("ano") == int(predictions.ano[0])) & (col(TONNES) > 0), 7
    ).otherwise(col(TONNES))
    masked_result = forecast.forecast_yields(
        read_flat(spark, tables).withColumn(TONNES, masked_tonnes)
    )
    assert_same_rows(
        masked_result.drop("actual_t_ha").toArrow(),
        result.drop("actual_t_ha").toArrow(),
    )


def test_forecasts_unseen_places_and_crops_only_when_training_data_exists(spark):
    holdout_rows = [
        (5100001, "A", "New", 2021, 1, 1, 9, 1),
        (4100001, "B", "Soja", 2021, 1, 1, 9, 1),
    ]
    columns = ("produto", "baseline_t_ha", "predicted_t_ha")
    with_history = forecast.forecast_yields(
        make_star(
            spark, [(5100001, "A", "Soja", 2020, 1, 1, 3, 1), *holdout_rows]
        ).flat()
    )
    assert collect_sorted_rows(with_history, *columns) == [
        ("New", None, approx(3)),
        ("Soja", 3, approx(3)),
    ]
    without_history = forecast.forecast_yields(make_star(spark, holdout_rows).flat())
    assert collect_sorted_rows(without_history, *columns) == [
        ("New", None, None),
        ("Soja", None, None),
    ]


def test_area_loss_risk_exceeds_min_auc_without_target_leakage(spark, tables):
    result = queries.area_loss_risk(spark, tables)
    predictions = result.toPandas()
    positive_scores = predictions.risk[predictions.lost].to_numpy()
    negative_scores = predictions.risk[~predictions.lost].to_numpy()
    assert predictions.risk.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.7
    masked_area = when(
        col("ano") == int(predictions.ano[0]), col(HARVESTED_AREA) * 0
    ).otherwise(col(HARVESTED_AREA))
    masked_result = forecast.predict_area_loss_risk(
        read_flat(spark, tables).withColumn(HARVESTED_AREA, masked_area)
    )
    assert_same_rows(
        masked_result.drop("lost").toArrow(), result.drop("lost").toArrow()
    )


def test_area_loss_risk_is_predicted_without_training_data(spark):
    (row,) = forecast.predict_area_loss_risk(
        make_star(spark, [(5100001, "A", "Soja", 2020, 2, 1, 1, 1)]).flat()
    ).collect()
    assert row.lost and 0 < row.risk < 1
