WITH harvests AS (
    SELECT uf, produto, ano, cod_municipio, sum(quantidade_t) AS tonnes, sum(area_colhida_ha) AS area
    FROM {{analytics/facts_with_yield}}
    GROUP BY ALL
), peers AS (
    SELECT uf, produto, ano, count(*) AS n_peers, sum(tonnes) / sum(area) AS state_yield,
           list_sort(list(tonnes / area))[(9 * count(*) + 9) // 10] AS benchmark_yield
    FROM harvests
    GROUP BY uf, produto, ano
)
SELECT uf, produto, ano, cod_municipio, tonnes / area AS rendimento_t_ha, n_peers, state_yield, benchmark_yield,
       greatest((benchmark_yield - rendimento_t_ha) * area, 0) AS gap_t
FROM harvests JOIN peers USING (uf, produto, ano)
