SELECT cod_municipio, produto, ano, sum(quantidade_t) AS tonnes, sum(area_colhida_ha) AS area
FROM {{analytics/facts_with_yield}}
GROUP BY ALL
