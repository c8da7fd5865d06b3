SELECT count(*) AS n_rows, count(DISTINCT municipio) AS n_municipalities, count(DISTINCT cod_municipio) AS n_codes,
       count(DISTINCT produto) AS n_products, count(DISTINCT ano) AS n_years,
       100 * avg((quantidade_t IS NULL)::INTEGER) AS pct_null_quantity
FROM {{operators/flat}}
