WITH published AS (
    SELECT cod_local, ano, produto, first(valor ORDER BY src_file, src_pos) AS published_kg_ha
    FROM {{operators/typed_records}}
    WHERE starts_with(variavel, 'Rendimento médio')
    GROUP BY ALL
)
SELECT published.*, 1000 * quantidade_t::DECIMAL(28, 2) / area_colhida_ha AS computed_kg_ha,
       abs(1000 * quantidade_t::DECIMAL(28, 2) - published_kg_ha::DECIMAL(19, 2) * area_colhida_ha)
           <= area_colhida_ha AS agrees
FROM published JOIN {{operators/cells}} USING (cod_local, ano, produto)
WHERE published_kg_ha IS NOT NULL AND quantidade_t IS NOT NULL AND area_colhida_ha > 0
