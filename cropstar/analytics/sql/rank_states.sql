SELECT *, (rank() OVER (PARTITION BY ano, produto ORDER BY producao_t DESC NULLS LAST))::INTEGER AS position,
       producao_t / nullif(sum(producao_t) OVER (PARTITION BY ano, produto), 0) AS share
FROM (SELECT ano, produto, uf, sum(quantidade_t) AS producao_t
      FROM {{operators/flat}}
      GROUP BY ano, uf, ROLLUP (produto))
