SELECT sk_municipio, sk_produto, sk_tempo, uf, produto, ano::INTEGER AS ano,
       area_plantada_ha, area_colhida_ha, quantidade_t, valor_producao_mil_reais
FROM fato_producao
JOIN dim_municipio USING (sk_municipio)
LEFT JOIN dim_produto USING (sk_produto) LEFT JOIN dim_tempo USING (sk_tempo)
WHERE uf IN (SELECT uf FROM access_grants WHERE usuario = 'regional_co')
