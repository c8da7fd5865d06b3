WITH facts AS (
    SELECT *, sum(quantidade_t) OVER crop / sum(area_colhida_ha) OVER crop AS crop_yield,
           sum(quantidade_t) OVER country / sum(area_colhida_ha) OVER country AS country_yield
    FROM {{analytics/facts_with_yield}}
    WINDOW crop AS (PARTITION BY ano, produto), country AS (PARTITION BY ano)
)
SELECT uf, ano, sum(quantidade_t) / sum(area_colhida_ha) AS state_yield, max(country_yield) AS national_yield,
       sum(crop_yield * area_colhida_ha) / sum(area_colhida_ha) AS expected_yield,
       expected_yield / nullif(national_yield, 0) AS mix_index,
       state_yield / nullif(expected_yield, 0) AS efficiency_index
FROM facts
GROUP BY uf, ano
