WITH losses AS (
    SELECT cod_municipio, produto, ano, sum(area_plantada_ha) AS planted, sum(area_colhida_ha) AS harvested
    FROM {{operators/flat}}
    WHERE area_plantada_ha IS NOT NULL AND area_colhida_ha IS NOT NULL
    GROUP BY ALL HAVING planted > 0 AND planted > harvested
), starts AS (
    SELECT cod_municipio, produto, ano FROM losses
    EXCEPT SELECT cod_municipio, produto, ano + 1 FROM losses
)
SELECT cod_municipio, produto, starts.ano AS first_year, max(losses.ano) AS last_year, count(*)::INTEGER AS n_years,
       sum(planted - harvested) AS lost_ha, 100 * lost_ha / sum(planted) AS perda_pct
FROM losses ASOF JOIN starts USING (cod_municipio, produto, ano)
GROUP BY cod_municipio, produto, starts.ano HAVING count(*) >= 2
