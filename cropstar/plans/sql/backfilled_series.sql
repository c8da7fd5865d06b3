-- Needs a table "links" with the place_code of each code and name.
WITH stored AS {{operators/flat}}, firsts AS (
    SELECT early_harvests.*, place_code, area_plantada_ha::DECIMAL(28, 2) - area_colhida_ha AS lost
    FROM early_harvests JOIN links USING (cod_municipio, municipio)
    WHERE place_code IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY place_code, produto, ano)
), facts AS (
    SELECT place_code AS cod_municipio, produto, ano, quantidade_t, area_colhida_ha,
           if(abs(lost) % 0.2 = 0.05, lost - sign(lost) * 0.05, round(lost, 1)) AS perda_area_ha,
           place_code != firsts.cod_municipio AS relinked
    FROM firsts
    WHERE coalesce(area_plantada_ha, area_colhida_ha, quantidade_t, valor_producao_mil_reais) IS NOT NULL
        AND (place_code, produto, ano) NOT IN (SELECT cod_municipio, produto, ano FROM stored)
    UNION ALL
    SELECT cod_municipio, produto, ano, quantidade_t, area_colhida_ha, perda_area_ha, NULL FROM stored
)
SELECT cod_municipio, produto, min(ano) AS first_year, max(ano) AS last_year, count(*) AS n_rows,
       count(relinked) AS n_backfilled, count(*) FILTER (relinked) AS n_relinked,
       sum(quantidade_t) AS producao_t, sum(area_colhida_ha) AS colhida_ha, sum(perda_area_ha) AS lost_ha
FROM facts
GROUP BY cod_municipio, produto
