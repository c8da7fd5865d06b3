SELECT uf, ano, count(*) AS file_rows, sum(quantidade_t) AS file_t,
       count(*) FILTER (loads) AS warehouse_rows, sum(quantidade_t) FILTER (loads) AS warehouse_t,
       file_rows = warehouse_rows AND file_t IS NOT DISTINCT FROM warehouse_t AS agree
FROM (SELECT *, length(municipio) BETWEEN 1 AND 120 AND length(produto) BETWEEN 1 AND 80
                AND ano BETWEEN -32760 AND 32767 AS loads
      FROM {{plans/star_of_extracts}})
GROUP BY uf, ano
