WITH producers AS (
    SELECT uf, produto, ano, cod_municipio, sum(quantidade_t) AS producao_t, sum(area_colhida_ha) AS colhida_ha
    FROM {{operators/flat}}
    GROUP BY ALL HAVING producao_t > 0
)
SELECT uf, produto, ano,
       (row_number() OVER (PARTITION BY uf, produto, ano ORDER BY producao_t DESC, cod_municipio))::INTEGER AS position,
       cod_municipio, producao_t, colhida_ha, producao_t / nullif(colhida_ha, 0) AS rendimento_t_ha,
       producao_t / sum(producao_t) OVER (PARTITION BY uf, produto, ano) AS state_share
FROM producers
QUALIFY position <= 10
