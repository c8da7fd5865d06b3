WITH nodes AS (
    SELECT ano,
           CASE grouping(regiao, uf, cod_municipio)
               WHEN 7 THEN 'country' WHEN 3 THEN 'region' WHEN 1 THEN 'state' ELSE 'municipality' END AS level,
           regiao, uf, cod_municipio, sum(quantidade_t) AS producao_t, sum(area_colhida_ha) AS colhida_ha
    FROM {{operators/flat}}
    GROUP BY ano, ROLLUP (regiao, uf, cod_municipio)
)
SELECT *, producao_t / nullif(colhida_ha, 0) AS rendimento_t_ha,
       if(level = 'country', NULL, producao_t / nullif(sum(producao_t) OVER siblings, 0)) AS parent_share
FROM nodes
WINDOW siblings AS (PARTITION BY ano, level, if(level = 'region', NULL, regiao), if(level = 'state', NULL, uf))
