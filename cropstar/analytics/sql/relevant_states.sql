WITH latest AS (
    SELECT uf, ano AS last_year, coalesce(sum(quantidade_t), 0) AS producao_t
    FROM {{operators/flat}}
    GROUP BY uf, ano
    QUALIFY ano = max(ano) OVER ()
)
SELECT *, producao_t / nullif(sum(producao_t) OVER (), 0) AS share FROM latest QUALIFY share >= 0.01
