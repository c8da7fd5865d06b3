WITH harvests AS {{analytics/harvest_yields}}
SELECT cod_municipio, produto, now.ano, now.tonnes / now.area AS rendimento_t_ha, count(*)::INTEGER AS baseline_years,
       sum(past.tonnes) / sum(past.area) AS baseline_t_ha, baseline_t_ha * now.area - now.tonnes AS shortfall_t
FROM harvests now JOIN harvests past USING (cod_municipio, produto)
WHERE now.ano - past.ano BETWEEN 1 AND 5
GROUP BY cod_municipio, produto, now.ano, now.tonnes, now.area
HAVING count(*) >= 3 AND sum(past.tonnes) > 0 AND 10 * now.tonnes * sum(past.area) < 7 * sum(past.tonnes) * now.area
