SELECT * FROM {{operators/staged_crops}}
QUALIFY count(sk_produto) OVER (PARTITION BY sk_produto) = 1 AND length(produto) <= 80 AND length(grupo) <= 40
