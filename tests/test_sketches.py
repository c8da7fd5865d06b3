"""Tests that compare approximate aggregations and samples with exact results."""

import math

import numpy as np
from pyspark.sql.functions import col, format_string, when
from pytest import approx

from cropstar.analytics import queries, sketches
from cropstar.crosscheck import load_sql
from cropstar.sources.tables import read_flat
from tests.support import make_df, collect_sorted_rows, make_star

FLAT_SUBQUERY = f"({load_sql('operators/flat')})"

# Covers a renamed municipality with two dimension rows, plus null, zero and negative measures.
EDGE_CASE_PANEL = [
    (5100001, "Old name", "Soja", 2020, 1, 1, 2, 1),
    (5100001, "New name", "Soja", 2020, 1, 1, 4, 1),
    (5100002, "Beta", "Soja", 2020, 1, 1, 0, 1),
    (5100003, "Gama", "Soja", 2020, 1, 0, 5, 1),
    (5100004, "Delta", "Soja", 2020, 1, 1, -1, 1),
    (4100001, "Épsilon", "Trigo", 2021, None, None, None, None),
]


def test_estimates_are_exact_on_small_edge_case_dataset(spark):
    star = make_star(spark, EDGE_CASE_PANEL)
    growers_df = sketches.estimate_growers(sketches.grower_sketches(star.flat()))
    assert collect_sorted_rows(growers_df) == [
        (year, crop, 3, 2) for year in (None, 2020) for crop in (None, "Soja")
    ]
    assert collect_sorted_rows(sketches.yield_quantiles(star)) == [
        ("Soja", 2020, 4, -1, 0, 4)
    ]
    sampled_rows = collect_sorted_rows(
        sketches.audit_sample(star.flat()),
        "sk_municipio",
        "stratum_rows",
        "quantidade_t",
    )
    assert sampled_rows == [
        (1, 5, 2),
        (2, 5, 4),
        (3, 5, 0),
        (4, 5, 5),
        (5, 5, -1),
        (6, 1, None),
    ]
    codes_df = make_df(
        spark,
        "cod_local string",
        [("7",), ("7.0",), ("\t7",), ("8",), ("8.5",), ("",), (None,)],
    )
    assert collect_sorted_rows(sketches.most_fetched_places(codes_df)) == [
        (7, 3, 4),
        (8, 1, 4),
    ]


def test_grower_estimates_are_within_tolerance_at_every_cube_level(spark, tables, duck):
    exact_counts = duck.sql(
        f"""SELECT ano, produto, count(*), count(DISTINCT cod_municipio)
            FROM {FLAT_SUBQUERY} WHERE quantidade_t > 0 GROUP BY CUBE (ano, produto) ORDER BY ALL NULLS FIRST"""
    ).fetchall()
    assert collect_sorted_rows(queries.approx_coverage(spark, tables)) == [
        (*row[:3], approx(row[3], 0.03, 1)) for row in exact_counts
    ]


def test_merged_sketches_do_not_double_count_municipalities(spark):
    facts_df = spark.range(300_000).selectExpr(
        "id % 100000 AS cod_municipio",
        "int(id % 3) AS ano",
        "'Soja' AS produto",
        "1 AS quantidade_t",
    )
    estimates = sketches.estimate_growers(sketches.grower_sketches(facts_df)).collect()
    assert [row.n_municipalities for row in estimates] == approx(
        [100_000] * 8, rel=0.03
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, tables, duck):
    exact_yields = duck.sql(
        """SELECT produto, ano, list_sort(list(quantidade_t / area_colhida_ha))
           FROM fato_producao JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
           WHERE quantidade_t IS NOT NULL AND area_colhida_ha > 0 GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    for (*key, values), row in zip(
        exact_yields,
        collect_sorted_rows(queries.approx_yield_quantiles(spark, tables)),
        strict=True,
    ):
        n = len(values)
        assert row[:3] == (*key, n)
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:]):
            low, high = (
                values[math.ceil((quantile + rank_error) * n) - 1]
                for rank_error in (-0.005, 0.005)
            )
            assert low - 1e-12 <= estimate <= high + 1e-12


def test_most_fetched_places_includes_heavy_hitters_and_excludes_rare_codes(
    spark, tables, duck
):
    typed_subquery = f"({load_sql('operators/typed_records')})"
    exact_counts = dict(
        duck.sql(
            f"SELECT cod_local, count(*) FROM {typed_subquery} WHERE cod_local NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(
        queries.approx_most_fetched_places(spark, tables)
    )
    assert {code for code, n in exact_counts.items() if n >= 0.002 * total} <= {
        code for code, *_ in heavy_hitters
    }
    for code, estimate, total_rows in heavy_hitters:
        assert (
            exact_counts[code] >= 0.001 * total
            and abs(estimate - exact_counts[code]) <= 0.001 * total
            and total_rows == total
        )


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = (
        when(row_id % 500 == 0, " 7.0")
        .when(row_id % 1100 == 1, "8")
        .otherwise(format_string("1%d", row_id))
    )
    heavy_hitters_df = sketches.most_fetched_places(
        spark.range(400_000, numPartitions=6).select(code.alias("cod_local"))
    )
    assert collect_sorted_rows(heavy_hitters_df) == [(7, approx(800, abs=100), 400_000)]


def test_audit_sample_covers_all_strata_and_is_uniform_and_deterministic(
    spark, tables, duck
):
    facts_pdf = duck.sql(FLAT_SUBQUERY).df()
    sample_df = queries.audit_sample(spark, tables)
    facts_pdf["size"] = facts_pdf.groupby(["uf", "produto"]).ano.transform("size")
    sample_pdf = sample_df.toPandas().merge(
        facts_pdf, on=["uf", "produto", "sk_municipio", "ano"], validate="one_to_one"
    )
    assert (sample_pdf.stratum_rows == sample_pdf["size"]).all()
    draws_by_stratum = sample_pdf.groupby(["uf", "produto"]).draw.apply(sorted)
    assert draws_by_stratum.tolist() == [
        list(range(1, min(n, 5) + 1))
        for n in facts_pdf.groupby(["uf", "produto"]).size()
    ]
    expected = np.minimum(5 / facts_pdf["size"], 1).groupby(facts_pdf.ano).sum()
    assert (
        (sample_pdf.groupby("ano").size() - expected).abs() <= 4 * np.sqrt(expected)
    ).all()
    repartitioned_df = read_flat(spark, tables).repartition(7)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sketches.audit_sample(repartitioned_df)
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        sketches.audit_sample(repartitioned_df, seed=1)
    )
