SELECT row_number() OVER (ORDER BY cod_local) AS sk_municipio, cod_local AS cod_municipio,
       first(municipio ORDER BY ano DESC, municipio DESC) AS municipio, uf, regiao
FROM {{operators/cells}} JOIN {{operators/states}} USING (uf)
GROUP BY cod_local, uf, regiao
