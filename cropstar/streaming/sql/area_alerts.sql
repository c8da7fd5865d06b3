WITH known AS (SELECT DISTINCT * FROM {{operators/typed_records}} WHERE usable AND valor IS NOT NULL),
planted AS (
    SELECT cod_local, ano, produto, fetched_at, first(valor ORDER BY src_file, src_pos) AS plantada_ha
    FROM known
    WHERE campo = 'area_plantada_ha'
    GROUP BY ALL
)
SELECT src_file, src_pos, cod_local, ano, produto, known.fetched_at, valor AS colhida_ha, plantada_ha
FROM known ASOF JOIN planted USING (cod_local, ano, produto, fetched_at)
WHERE campo = 'area_colhida_ha' AND valor > plantada_ha
