SELECT * FROM {{operators/staged_places}}
QUALIFY count(sk_municipio) OVER (PARTITION BY sk_municipio) = 1 AND cod_municipio IS NOT NULL
    AND length(municipio) <= 120 AND length(uf) <= 2 AND coalesce(length(regiao), 0) <= 20
