WITH facts AS (
    SELECT * FROM {{operators/staged_facts}}
    QUALIFY count(*) OVER (PARTITION BY sk_municipio, sk_produto, sk_tempo) = 1
)
SELECT facts.*, cod_municipio, municipio, uf, regiao, produto, ano, data_referencia
FROM facts
JOIN {{plans/sound_places}} places USING (sk_municipio)
JOIN {{plans/sound_crops}} crops USING (sk_produto)
JOIN {{plans/sound_years}} years USING (sk_tempo)
