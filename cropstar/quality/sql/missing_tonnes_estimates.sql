WITH donors AS {{analytics/facts_with_yield}},
states AS (
    SELECT uf, produto, ano, count(*) AS n, sum(quantidade_t) / sum(area_colhida_ha) AS y FROM donors GROUP BY ALL
), country AS (
    SELECT produto, ano, count(*) AS n, sum(quantidade_t) / sum(area_colhida_ha) AS y FROM donors GROUP BY ALL
)
SELECT sk_municipio, produto, ano,
       CASE WHEN states.n > 0 THEN 'state' WHEN country.n > 0 THEN 'country' ELSE 'none' END AS basis,
       coalesce(states.n, country.n, 0) AS n_donors, area_colhida_ha * coalesce(states.y, country.y) AS estimated_t
FROM {{operators/flat}} LEFT JOIN states USING (uf, produto, ano) LEFT JOIN country USING (produto, ano)
WHERE quantidade_t IS NULL AND area_colhida_ha > 0
