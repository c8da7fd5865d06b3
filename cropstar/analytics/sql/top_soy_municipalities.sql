WITH growers AS (
    SELECT municipio, uf, sum(quantidade_t) AS producao_t, sum(area_colhida_ha) AS area_colhida_ha
    FROM {{operators/flat}}
    WHERE produto = 'Soja (em grão)' AND ano >= ALL (SELECT ano FROM dim_tempo)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY producao_t DESC NULLS LAST, municipio, uf))::INTEGER AS position, *,
       producao_t / nullif(area_colhida_ha, 0) AS rendimento_t_ha
FROM growers
QUALIFY position <= 10
