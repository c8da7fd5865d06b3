SELECT * REPLACE (nullif(municipio, '') AS municipio, nullif(uf, '') AS uf, nullif(regiao, '') AS regiao,
                  nullif(produto, '') AS produto, nullif(grupo, '') AS grupo)
FROM {{operators/flat}}
