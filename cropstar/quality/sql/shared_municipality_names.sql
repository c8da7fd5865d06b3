WITH codes AS (
    SELECT municipio, cod_municipio, list(DISTINCT uf) AS states, coalesce(sum(quantidade_t), 0) AS tonnes
    FROM dim_municipio LEFT JOIN fato_producao USING (sk_municipio)
    GROUP BY ALL
)
SELECT municipio, count(*) AS n_codes, len(list_distinct(flatten(list(states)))) AS n_states,
       sum(tonnes) AS producao_t, max(tonnes) AS largest_code_t
FROM codes
GROUP BY municipio HAVING n_codes > 1
