WITH harvests AS (
    SELECT cod_municipio, produto, ano, sum(area_plantada_ha) AS p, sum(area_colhida_ha) AS h, sum(quantidade_t) AS q
    FROM {{operators/flat}}
    GROUP BY ALL HAVING p > 0 AND h > 0 AND q > 0
)
SELECT cod_municipio, produto, now.ano, ln(now.q / past.q) AS total_growth, ln(now.p / past.p) AS planting_growth,
       ln((now.h / now.p) / (past.h / past.p)) AS retention_growth,
       ln((now.q / now.h) / (past.q / past.h)) AS yield_growth
FROM harvests now JOIN harvests past USING (cod_municipio, produto)
WHERE past.ano = now.ano - 1
