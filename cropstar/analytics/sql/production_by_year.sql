SELECT ano::INTEGER AS ano, count(*) AS linhas, sum(quantidade_t) AS producao_t
FROM fato_producao JOIN dim_tempo USING (sk_tempo)
GROUP BY ALL
