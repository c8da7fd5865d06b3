WITH yields AS (
    SELECT uf, ano, coalesce(sum(quantidade_t), 0) / nullif(sum(area_colhida_ha), 0) AS rend
    FROM {{operators/flat}}
    GROUP BY ALL
), relevant AS (SELECT *, count(*) OVER () AS n_relevant FROM {{analytics/relevant_states}})
SELECT relevant.uf, early.ano AS first_year, last_year, n_relevant, early.rend AS rend_first, late.rend AS rend_last,
       (late.rend / early.rend - 1) * 100 AS var_pct
FROM relevant
JOIN yields early ON early.uf = relevant.uf AND early.ano = (SELECT min(ano) FROM yields)
JOIN yields late ON late.uf = relevant.uf AND late.ano = last_year
WHERE n_relevant >= 2 AND early.rend > 0 AND late.rend IS NOT NULL
