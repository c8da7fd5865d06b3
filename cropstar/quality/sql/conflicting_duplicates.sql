SELECT cod_local, ano, produto, campo, count(*) AS n_records, count(DISTINCT src_file) AS n_files,
       count(DISTINCT [valor]) AS n_values, first(valor ORDER BY src_file, src_pos) AS kept_valor,
       min(valor) AS min_valor, max(valor) AS max_valor
FROM (SELECT DISTINCT * FROM {{operators/typed_records}} WHERE usable)
GROUP BY ALL HAVING n_values > 1
