WITH yearly AS (
    SELECT uf, ano::INTEGER AS ano, sum(quantidade_t) AS producao_t
    FROM fato_producao JOIN dim_municipio USING (sk_municipio) JOIN dim_tempo USING (sk_tempo)
    GROUP BY ALL
), paired AS (
    SELECT now.*, earlier.producao_t AS producao_ano_anterior,
           ((now.producao_t - earlier.producao_t) * 100)::HUGEINT AS n, (earlier.producao_t * 100)::HUGEINT AS d
    FROM yearly now ASOF LEFT JOIN yearly earlier ON now.uf = earlier.uf AND now.ano > earlier.ano
)
SELECT * EXCLUDE (n, d), sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 100 AS variacao_pct
FROM paired
