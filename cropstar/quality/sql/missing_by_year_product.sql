SELECT ano::INTEGER AS ano, produto, count(*) AS n_rows, count(*) - count(quantidade_t) AS n_missing,
       100 * n_missing / n_rows AS pct_missing
FROM fato_producao JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
GROUP BY ano, produto
