WITH pooled AS (
    SELECT uf, produto, sum(area_plantada_ha) AS plantada_ha, sum(area_colhida_ha) AS colhida_ha,
           ((plantada_ha - colhida_ha) * 100)::HUGEINT AS n, (plantada_ha * 100)::HUGEINT AS d
    FROM fato_producao JOIN dim_municipio USING (sk_municipio) JOIN dim_produto USING (sk_produto)
    GROUP BY uf, produto
)
SELECT * EXCLUDE (n, d), sign(n) * ((20000 * abs(n) + d) // (2 * d)) / 100 AS perda_pct FROM pooled WHERE d > 0
