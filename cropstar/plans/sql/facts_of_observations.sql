SELECT * EXCLUDE (cod_municipio, municipio, uf, regiao, produto, ano) FROM {{plans/ingested_star}}
