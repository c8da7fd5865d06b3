SELECT dense_rank() OVER (ORDER BY cod_local) AS sk_municipio, dense_rank() OVER (ORDER BY produto) AS sk_produto,
       dense_rank() OVER (ORDER BY ano) AS sk_tempo, cod_local AS cod_municipio,
       first(municipio) OVER (PARTITION BY cod_local ORDER BY ano DESC, municipio DESC) AS municipio,
       uf, regiao, produto, ano, cells.* EXCLUDE (cod_local, ano, produto, municipio, uf)
FROM {{operators/cells}} cells JOIN {{operators/states}} USING (uf)
