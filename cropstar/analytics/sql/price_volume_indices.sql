WITH crops AS (
    SELECT uf, produto, ano, sum(quantidade_t)::DOUBLE AS q, sum(valor_producao_mil_reais) / sum(quantidade_t) AS p
    FROM {{operators/flat}}
    WHERE quantidade_t > 0 AND valor_producao_mil_reais > 0
    GROUP BY ALL
), links AS (
    SELECT uf, now.ano, count(*) AS n_crops, sum(past.p * now.q) / sum(past.p * past.q) AS volume_index,
           sum(now.p * now.q) / sum(past.p * now.q) AS price_index, volume_index * price_index AS value_index
    FROM crops now JOIN crops past USING (uf, produto)
    WHERE past.ano = now.ano - 1
    GROUP BY uf, now.ano
)
SELECT *, product(volume_index) OVER so_far AS chained_volume, product(price_index) OVER so_far AS chained_price
FROM links
WINDOW so_far AS (PARTITION BY uf ORDER BY ano)
