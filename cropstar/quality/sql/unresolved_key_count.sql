SELECT count(*) AS n
FROM {{operators/cells}}
WHERE cod_local NOT IN (SELECT cod_municipio FROM dim_municipio)
   OR produto NOT IN (SELECT produto FROM dim_produto)
   OR ano NOT IN (SELECT ano FROM dim_tempo)
