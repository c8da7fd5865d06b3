SELECT first_year, last_year, n_relevant, first(uf ORDER BY var_pct DESC, uf) AS best_uf, max(var_pct) AS best_pct,
       first(uf ORDER BY var_pct, uf) AS worst_uf, min(var_pct) AS worst_pct
FROM {{analytics/yield_change_by_state}}
GROUP BY ALL
