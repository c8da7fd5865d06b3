WITH actual AS (
    SELECT cod_municipio, ano, sum(quantidade_t) AS actual_t
    FROM fato_producao JOIN dim_municipio USING (sk_municipio) JOIN dim_tempo USING (sk_tempo)
    GROUP BY ALL
), expected AS (
    SELECT cod_municipio, ano, first(publicado_t ORDER BY publicado_em DESC, publicado_t DESC NULLS LAST) AS expected_t
    FROM control_totals
    GROUP BY ALL
)
SELECT cod_municipio, ano::INTEGER AS ano, actual_t, expected_t,
       (actual_t - expected_t) / nullif(abs(expected_t), 0) AS rel_diff,
       CASE WHEN actual_t IS NULL THEN 'no_actual' WHEN expected_t IS NULL THEN 'no_expected'
            WHEN 50 * abs(actual_t - expected_t) <= abs(expected_t) THEN 'ok' ELSE 'differs' END AS status
FROM actual FULL JOIN expected USING (cod_municipio, ano)
