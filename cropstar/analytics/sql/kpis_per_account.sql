SELECT usuario, ano, count(*) AS n_rows, sum(quantidade_t) AS producao_t, sum(area_plantada_ha) AS plantada_ha,
       sum(area_colhida_ha) AS colhida_ha, sum(valor_producao_mil_reais) AS valor_mil_reais,
       producao_t / nullif(colhida_ha, 0) AS rendimento_t_ha
FROM {{operators/flat}} JOIN (SELECT DISTINCT usuario, uf FROM access_grants WHERE usuario IS NOT NULL) USING (uf)
GROUP BY usuario, ano
