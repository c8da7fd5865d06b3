SELECT row_number() OVER (ORDER BY ano) AS sk_tempo, ano, (floor(ano / 10) * 10)::INTEGER AS decada,
       CASE WHEN ano BETWEEN 1 AND 9999 THEN make_date(ano, 12, 31) END AS data_referencia
FROM {{operators/cells}}
GROUP BY ano
