SELECT try_cast(regexp_extract(sk_produto, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS sk_produto, produto, grupo
FROM stg_dim_produto
