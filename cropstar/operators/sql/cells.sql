WITH pivoted AS (
    SELECT cod_local, ano, produto, max(municipio) AS municipio, uf,
           max(valor) FILTER (campo = 'area_plantada_ha') AS area_plantada_ha,
           max(valor) FILTER (campo = 'area_colhida_ha') AS area_colhida_ha,
           max(valor) FILTER (campo = 'quantidade_t') AS quantidade_t,
           max(valor) FILTER (campo = 'valor_producao_mil_reais') AS valor_producao_mil_reais
    FROM {{operators/kept_records}} kept
    WHERE uf IS NOT NULL AND kept.municipio IS NOT NULL
    GROUP BY cod_local, ano, produto, uf
    HAVING count(valor) > 0
)
SELECT * EXCLUDE (lost),
       try_cast(CASE WHEN abs(lost) % 0.2 = 0.05 THEN lost - sign(lost) * 0.05 ELSE round(lost, 1) END
                AS DECIMAL(18, 2)) AS perda_area_ha,
       area_colhida_ha > area_plantada_ha AS flag_area_inconsistente
FROM (SELECT *, area_plantada_ha::DECIMAL(28, 2) - area_colhida_ha AS lost FROM pivoted)
