WITH prices AS (
    SELECT ano, 1000 * coalesce(sum(valor_producao_mil_reais), 0) / nullif(sum(quantidade_t), 0) AS r_por_t
    FROM {{operators/flat}}
    GROUP BY ano
)
SELECT *, (r_por_t / nullif((SELECT r_por_t FROM prices ORDER BY ano LIMIT 1), 0) - 1) * 100 AS var_pct FROM prices
