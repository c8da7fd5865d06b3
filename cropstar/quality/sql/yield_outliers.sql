WITH facts AS (
    SELECT sk_municipio, produto, ano::INTEGER AS ano, quantidade_t / area_colhida_ha AS rendimento_t_ha
    FROM fato_producao JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
    WHERE quantidade_t > 0 AND area_colhida_ha > 0
), middles AS (
    SELECT produto, ano, median(ln(rendimento_t_ha)) AS m FROM facts GROUP BY ALL HAVING count(*) >= 10
), spreads AS (
    SELECT produto, ano, m, median(abs(ln(rendimento_t_ha) - m)) AS d
    FROM facts JOIN middles USING (produto, ano)
    GROUP BY ALL HAVING d >= 1e-9
)
SELECT facts.*, exp(m) AS typical_t_ha, (ln(rendimento_t_ha) - m) / (1.4826 * d) AS score
FROM facts JOIN spreads USING (produto, ano)
WHERE abs(score) > 3.5
