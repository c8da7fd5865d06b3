SELECT try_cast(regexp_extract(COLUMNS('^(sk|cod)_.*'), '^ *([+-]?\d+) *$', 1) AS BIGINT) AS '\0',
       municipio, nullif(uf, '') AS uf, nullif(regiao, '') AS regiao
FROM stg_dim_municipio
