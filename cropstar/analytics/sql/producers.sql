SELECT produto, ano, cod_municipio, sum(quantidade_t) AS tonnes FROM {{operators/flat}} GROUP BY ALL HAVING tonnes > 0
