WITH leaders AS (
    SELECT cod_municipio, ano, first(produto ORDER BY planted DESC, produto) AS crop
    FROM (SELECT cod_municipio, ano, produto, sum(area_plantada_ha) AS planted FROM {{operators/flat}} GROUP BY ALL)
    WHERE planted > 0
    GROUP BY ALL
)
SELECT now.ano, past.crop AS from_crop, now.crop AS to_crop, count(*) AS n_municipalities,
       count(*) / sum(count(*)) OVER (PARTITION BY now.ano, past.crop) AS share
FROM leaders now JOIN leaders past ON past.cod_municipio = now.cod_municipio AND past.ano = now.ano - 1
GROUP BY now.ano, past.crop, now.crop
