WITH incoming AS (
    SELECT cod_local AS cod_municipio, cells.*, true AS came,
           (SELECT max(sk_municipio) FROM dim_municipio d WHERE d.cod_municipio = cells.cod_local) AS prior_sk
    FROM {{operators/cells}} cells
), stored AS (SELECT *, sk_municipio AS prior_sk FROM {{operators/flat}}),
judged AS (
    SELECT cod_municipio, prior_sk, produto, ano, s, i,
           CASE WHEN came IS NULL THEN 'kept' WHEN s.sk_municipio IS NULL THEN 'inserted'
                WHEN [i.area_plantada_ha, i.area_colhida_ha, i.quantidade_t, i.valor_producao_mil_reais]
                     IS DISTINCT FROM
                     [s.area_plantada_ha, s.area_colhida_ha, s.quantidade_t, s.valor_producao_mil_reais]
                THEN 'updated' ELSE 'unchanged' END AS action,
           action IN ('inserted', 'updated') AS taken
    FROM stored s FULL JOIN incoming i USING (cod_municipio, prior_sk, produto, ano)
)
SELECT cod_municipio, prior_sk, produto, ano,
       if(taken, i.area_plantada_ha, s.area_plantada_ha) AS area_plantada_ha,
       if(taken, i.area_colhida_ha, s.area_colhida_ha) AS area_colhida_ha,
       if(taken, i.quantidade_t, s.quantidade_t) AS quantidade_t,
       if(taken, i.valor_producao_mil_reais, s.valor_producao_mil_reais) AS valor_producao_mil_reais,
       if(taken, i.perda_area_ha, s.perda_area_ha) AS perda_area_ha,
       if(taken, i.flag_area_inconsistente, s.flag_area_inconsistente) AS flag_area_inconsistente,
       action
FROM judged
