SELECT dimensao, orfas
FROM (
    SELECT count(*) FILTER (sk_municipio NOT IN (SELECT sk_municipio FROM dim_municipio)) AS municipio,
           count(*) FILTER (sk_produto NOT IN (SELECT sk_produto FROM dim_produto)) AS produto,
           count(*) FILTER (sk_tempo NOT IN (SELECT sk_tempo FROM dim_tempo)) AS tempo
    FROM fato_producao
) UNPIVOT (orfas FOR dimensao IN (municipio, produto, tempo))
