WITH large AS (
    SELECT uf, produto, ano, sum(area_plantada_ha) AS plantada_ha, coalesce(sum(area_colhida_ha), 0) AS colhida_ha,
           10000 * (plantada_ha - colhida_ha) / (100 * plantada_ha) AS perda_pct
    FROM {{operators/flat}}
    GROUP BY uf, produto, ano HAVING plantada_ha >= 100000
)
SELECT *, (row_number() OVER (ORDER BY perda_pct DESC, uf, produto, ano))::INTEGER AS position,
       (SELECT perda_pct FROM {{analytics/national_area_loss}}) AS national_pct
FROM large
