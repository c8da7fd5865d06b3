SELECT *, rank() OVER largest_first AS position,
       CASE WHEN producao_t IS NOT NULL
            THEN sum(producao_t) OVER largest_first / nullif(sum(producao_t) OVER (PARTITION BY ano), 0)
       END AS cumulative_share
FROM (SELECT ano, cod_municipio, sum(quantidade_t) AS producao_t FROM {{operators/flat}} GROUP BY ALL)
WINDOW largest_first AS (PARTITION BY ano ORDER BY producao_t DESC NULLS LAST)
