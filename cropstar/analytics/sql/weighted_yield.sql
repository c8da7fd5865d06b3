SELECT uf, produto, ano, count(*) AS n_rows,
       sum(quantidade_t) / nullif(sum(area_colhida_ha), 0) AS rendimento_t_ha,
       sum(quantidade_t) FILTER (area_colhida_ha IS NOT NULL)
           / nullif(sum(area_colhida_ha) FILTER (quantidade_t IS NOT NULL), 0) AS paired_t_ha,
       avg(CASE WHEN area_colhida_ha > 0 THEN quantidade_t / area_colhida_ha END) AS mean_t_ha
FROM {{operators/flat}}
GROUP BY ALL
