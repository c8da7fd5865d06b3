WITH points AS (SELECT cod_municipio, produto, ano, tonnes / area AS y FROM {{analytics/harvest_yields}}),
lines AS (
    SELECT cod_municipio, produto, count(*)::INTEGER AS n_years, regr_slope(y, ano) AS slope,
           avg(y) AS mean_y, avg(ano) AS mean_year
    FROM points
    GROUP BY ALL HAVING count(*) >= 3
), medians AS (
    SELECT cod_municipio, produto, median((late.y - early.y) / (late.ano - early.ano)) AS median_slope
    FROM points early JOIN points late USING (cod_municipio, produto)
    WHERE early.ano < late.ano
    GROUP BY ALL
)
SELECT cod_municipio, produto, n_years, slope,
       sqrt(sum(pow(y - mean_y - slope * (ano - mean_year), 2)) / (n_years - 2)) AS residual_sd, median_slope
FROM points JOIN lines USING (cod_municipio, produto) JOIN medians USING (cod_municipio, produto)
GROUP BY cod_municipio, produto, n_years, slope, median_slope
