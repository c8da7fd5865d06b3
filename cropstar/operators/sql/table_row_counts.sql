SELECT tabela, linhas
FROM (
    SELECT (SELECT count(*) FROM dim_municipio) AS dim_municipio, (SELECT count(*) FROM dim_produto) AS dim_produto,
           (SELECT count(*) FROM dim_tempo) AS dim_tempo, (SELECT count(*) FROM fato_producao) AS fato_producao
) UNPIVOT (linhas FOR tabela IN (dim_municipio, dim_produto, dim_tempo, fato_producao))
