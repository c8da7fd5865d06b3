SELECT try_cast(regexp_extract(sk_tempo, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS sk_tempo,
       try_cast(regexp_extract(COLUMNS('^(ano|decada)$'), '^ *([+-]?\d+) *$', 1) AS SMALLINT)::INTEGER AS '\0',
       try_cast(regexp_extract(data_referencia, '^\d{4}-\d\d-\d\d$') AS DATE) AS data_referencia
FROM stg_dim_tempo
