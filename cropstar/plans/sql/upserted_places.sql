WITH incoming AS (
    SELECT * REPLACE ((SELECT max(sk_municipio) FROM dim_municipio d WHERE d.cod_municipio = p.cod_municipio)
                      AS sk_municipio)
    FROM {{operators/place_dimension}} p
)
SELECT coalesce(i.cod_municipio, s.cod_municipio) AS cod_municipio, s.sk_municipio AS prior_sk,
       coalesce(s.sk_municipio,
                greatest(0, (SELECT max(sk_municipio) FROM dim_municipio),
                         (SELECT max(sk_municipio) FROM fato_producao))
                + row_number() OVER (PARTITION BY s.sk_municipio ORDER BY i.cod_municipio)) AS sk_municipio,
       coalesce(i.municipio, s.municipio) AS municipio, coalesce(i.uf, s.uf) AS uf,
       coalesce(i.regiao, s.regiao) AS regiao,
       CASE WHEN i.cod_municipio IS NULL THEN 'kept' WHEN s.cod_municipio IS NULL THEN 'inserted'
            WHEN i.municipio = s.municipio AND i.uf = s.uf AND i.regiao = s.regiao THEN 'unchanged'
            ELSE 'updated' END AS action
FROM dim_municipio s FULL JOIN incoming i ON i.sk_municipio = s.sk_municipio
