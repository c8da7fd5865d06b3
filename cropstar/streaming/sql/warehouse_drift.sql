WITH stored AS (
    SELECT cod_municipio AS cod_local, ano, produto, sum(quantidade_t) AS stored_t FROM {{operators/flat}} GROUP BY ALL
)
SELECT DISTINCT src_file, src_pos, cod_local, ano, produto, valor AS incoming_t, stored_t,
       (valor - stored_t) / nullif(abs(stored_t), 0) AS rel_diff
FROM {{operators/typed_records}} JOIN stored USING (cod_local, ano, produto)
WHERE campo = 'quantidade_t' AND valor <> stored_t
