WITH incoming AS (SELECT produto, ano, uf, quantidade_t FROM {{plans/star_of_extracts}})
SELECT produto, ano, uf, origin, count(*) AS linhas, sum(quantidade_t) AS producao_t
FROM (SELECT *, 'extracts' AS origin FROM incoming
      UNION ALL
      SELECT produto, ano, uf, quantidade_t, 'warehouse'
      FROM {{operators/flat}} ANTI JOIN incoming USING (produto, ano))
GROUP BY ALL
