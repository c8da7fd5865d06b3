WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY cod_local, ano, produto, campo ORDER BY src_file, src_pos) AS nth
    FROM (SELECT DISTINCT * FROM {{operators/typed_records}})
), judged AS (
    SELECT src_file, src_pos,
           CASE WHEN campo IS NULL THEN 'unknown_variable' WHEN NOT has_key THEN 'bad_key'
                WHEN nth > 1 THEN 'duplicate' WHEN records.uf IS NULL THEN 'unknown_state'
                WHEN records.municipio IS NULL THEN 'no_name' WHEN cells.uf IS NULL THEN 'empty_cell' END AS reason
    FROM records LEFT JOIN {{operators/cells}} cells USING (cod_local, ano, produto)
)
SELECT DISTINCT * EXCLUDE (fetched_at) FROM observations JOIN judged USING (src_file, src_pos) WHERE reason IS NOT NULL
