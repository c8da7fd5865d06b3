SELECT *, lag(ano) OVER in_order AS ano_anterior,
       (rendimento_t_ha / nullif(lag(rendimento_t_ha) OVER in_order, 0) - 1) * 100 AS variacao_pct
FROM (SELECT cod_municipio, ano, sum(area_colhida_ha) AS colhida_ha,
             sum(quantidade_t) / nullif(sum(area_colhida_ha), 0) AS rendimento_t_ha
      FROM {{operators/flat}}
      GROUP BY ALL)
WINDOW in_order AS (PARTITION BY cod_municipio ORDER BY ano)
