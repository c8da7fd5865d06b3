WITH dim_municipio AS {{plans/sound_places}},
     dim_produto AS {{plans/sound_crops}},
     dim_tempo AS {{plans/sound_years}},
     fato_producao AS (
         SELECT * EXCLUDE (cod_municipio, municipio, uf, regiao, produto, ano, data_referencia)
         FROM {{plans/loaded_facts}}
     )
SELECT analysis, position, municipio, uf, produto, ano, dimensao, producao_t, area_colhida_ha, rendimento_t_ha,
       producao_ano_anterior, variacao_pct, plantada_ha, colhida_ha, perda_pct, orfas
FROM (
    SELECT 'top_soy_municipalities' AS analysis, * FROM {{analytics/top_soy_municipalities}}
    UNION ALL BY NAME SELECT 'production_yoy_by_state' AS analysis, * FROM {{analytics/production_yoy_by_state}}
    UNION ALL BY NAME SELECT 'area_loss_by_state_product' AS analysis, * FROM {{analytics/area_loss_by_state_product}}
    UNION ALL BY NAME SELECT 'orphan_counts' AS analysis, * FROM {{quality/orphan_counts}}
)
