SELECT * FROM {{operators/typed_records}}
WHERE usable
QUALIFY row_number() OVER (PARTITION BY cod_local, ano, produto, campo ORDER BY src_file, src_pos) = 1
