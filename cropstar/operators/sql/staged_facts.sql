SELECT try_cast(regexp_extract(COLUMNS('^sk_.*'), '^ *([+-]?\d+) *$', 1) AS BIGINT) AS '\0',
       try_cast(regexp_extract(COLUMNS('.*_(ha|t|reais)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
                AS DECIMAL(18, 2)) AS '\0',
       CASE lower(flag_area_inconsistente) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS flag_area_inconsistente
FROM stg_fato_producao
