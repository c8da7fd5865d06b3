SELECT ano, produto, count(*) AS n_rows, sum(quantidade_t) AS producao_t, sum(area_plantada_ha) AS plantada_ha,
       sum(area_colhida_ha) AS colhida_ha, sum(valor_producao_mil_reais) AS valor_mil_reais,
       producao_t / nullif(colhida_ha, 0) AS rendimento_t_ha
FROM {{operators/flat}}
GROUP BY CUBE (ano, produto) HAVING count(*) > 0
