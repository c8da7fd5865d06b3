WITH stripped AS (
    SELECT src_file, src_pos, fetched_at,
           regexp_replace(COLUMNS('^(cod_local|nome_local|variavel|ano|produto|v)$'),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS '\1'
    FROM observations
), numbers AS (
    SELECT *, nullif(regexp_extract(COLUMNS('^(cod_local|ano|v)$'),
                                    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS '\1_number'
    FROM stripped
), typed AS (
    SELECT src_file, src_pos, fetched_at, produto, v, variavel,
           CASE WHEN try_cast(cod_local_number AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(cod_local_number AS DECIMAL(38, 18)) AS BIGINT) END AS cod_local,
           CASE WHEN try_cast(ano_number AS DECIMAL(38, 18)) % 1 = 0
                THEN try_cast(try_cast(ano_number AS DECIMAL(38, 18)) AS INTEGER) END AS ano,
           CASE WHEN starts_with(variavel, 'Área plantada') THEN 'area_plantada_ha'
                WHEN starts_with(variavel, 'Área colhida') THEN 'area_colhida_ha'
                WHEN starts_with(variavel, 'Quantidade produzida') THEN 'quantidade_t'
                WHEN starts_with(variavel, 'Valor da produção') THEN 'valor_producao_mil_reais' END AS campo,
           try_cast(v_number AS DECIMAL(18, 2)) AS valor,
           regexp_replace(nome_local, '[\t-\r\x{85}\p{Z}]*[-(][\t-\r\x{85}\p{Z}]*[A-Z]{2}\)?$', '') AS municipio
    FROM numbers
)
SELECT typed.*, states.uf, cod_local IS NOT NULL AND ano IS NOT NULL AND produto IS NOT NULL AS has_key,
       has_key AND campo IS NOT NULL AS usable
FROM typed LEFT JOIN {{operators/states}} states ON states.code = cod_local // 100000
