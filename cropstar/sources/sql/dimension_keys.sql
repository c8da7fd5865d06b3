SELECT src_file, ano, cod_local, nome_local, produto, variavel FROM {{sources/parsed_files}}
