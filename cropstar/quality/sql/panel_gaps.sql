WITH years AS (
    SELECT cod_municipio, produto, ano, count(quantidade_t) > 0 AS reported FROM {{operators/flat}} GROUP BY ALL
), gaps AS (
    SELECT cod_municipio, produto, ano + 1 AS first_missing,
           lead(ano) OVER (PARTITION BY cod_municipio, produto ORDER BY ano) - 1 AS last_missing
    FROM years
    WHERE reported
)
SELECT cod_municipio, produto, first_missing, last_missing, last_missing - first_missing + 1 AS n_years,
       (count(*) FILTER (ano BETWEEN first_missing AND last_missing))::INTEGER AS null_years
FROM gaps JOIN years USING (cod_municipio, produto)
WHERE first_missing <= last_missing
GROUP BY ALL
