SELECT row_number() OVER (ORDER BY produto) AS sk_produto, produto, 'Grãos' AS grupo
FROM {{operators/cells}}
GROUP BY produto
