SELECT f.*, cod_municipio, municipio, uf, regiao, produto, grupo,
       ano::INTEGER AS ano, decada::INTEGER AS decada, data_referencia
FROM fato_producao f
JOIN dim_municipio USING (sk_municipio) JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
