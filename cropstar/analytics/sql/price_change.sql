SELECT min(ano) AS first_year, max(ano) AS last_year, first(r_por_t ORDER BY ano) AS first_price,
       last(r_por_t ORDER BY ano) AS last_price, last(var_pct ORDER BY ano) AS var_pct
FROM {{analytics/price_per_tonne}}
HAVING count(*) > 0
