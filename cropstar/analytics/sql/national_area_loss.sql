SELECT coalesce(sum(area_plantada_ha), 0) AS plantada_ha, coalesce(sum(area_colhida_ha), 0) AS colhida_ha,
       100 * (plantada_ha - colhida_ha) / nullif(plantada_ha, 0) AS perda_pct
FROM {{operators/flat}}
