WITH names AS (SELECT cod_local, ano, max(municipio) AS municipio FROM {{operators/cells}} GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY cod_local ORDER BY ano)
              - row_number() OVER (PARTITION BY cod_local, municipio ORDER BY ano) AS run
    FROM names
)
SELECT cod_local, (row_number() OVER (PARTITION BY cod_local ORDER BY min(ano)))::INTEGER AS version, municipio,
       min(ano) AS from_year, max(ano) AS to_year, max(ano) = max(max(ano)) OVER (PARTITION BY cod_local) AS is_current
FROM runs
GROUP BY cod_local, municipio, run
