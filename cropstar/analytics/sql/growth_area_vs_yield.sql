WITH ends AS (
    SELECT uf, produto, first_year, last_year,
           coalesce(sum(quantidade_t) FILTER (ano = first_year), 0) AS q0,
           coalesce(sum(quantidade_t) FILTER (ano = last_year), 0) AS q1,
           sum(area_colhida_ha) FILTER (ano = first_year) AS a0, sum(area_colhida_ha) FILTER (ano = last_year) AS a1
    FROM (SELECT *, min(ano) OVER () AS first_year, max(ano) OVER () AS last_year FROM {{operators/flat}})
    GROUP BY ALL
)
SELECT uf, produto, first_year, last_year, q1 - q0 AS change_t, (a1 - a0) * (q0 / a0 + q1 / a1) / 2 AS area_effect_t,
       (q1 / a1 - q0 / a0) * (a0 + a1) / 2 AS yield_effect_t
FROM ends
WHERE a0 > 0 AND a1 > 0
