SELECT cod_local, ano, produto, campo, valor, fetched_at, src_file, src_pos
FROM {{operators/typed_records}}
WHERE usable
QUALIFY row_number() OVER (PARTITION BY cod_local, ano, produto, campo ORDER BY fetched_at DESC, src_file, src_pos) = 1
