WITH sides AS (
    SELECT side, cod_municipio, produto, ano,
           [sum(quantidade_t), sum(area_plantada_ha), sum(area_colhida_ha), sum(valor_producao_mil_reais)] AS sums
    FROM (SELECT 'old' AS side, * FROM {{operators/flat}}
          UNION ALL BY NAME
          SELECT 'new' AS side, * FROM {{plans/loaded_facts}})
    GROUP BY ALL
)
SELECT cod_municipio, produto, ano,
       CASE WHEN count(*) = 2 THEN 'revised' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change,
       max(sums[1]) FILTER (side = 'old') AS old_t, max(sums[1]) FILTER (side = 'new') AS new_t
FROM sides
GROUP BY cod_municipio, produto, ano HAVING count(DISTINCT sums) = count(*)
