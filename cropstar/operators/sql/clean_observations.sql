SELECT cod_local, ano, produto, campo, valor, uf, municipio, src_file, src_pos FROM {{operators/kept_records}}
