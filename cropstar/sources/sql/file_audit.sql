SELECT src_file, status, len(elements) - 1 AS records, if(status = 'unresolved', missing, NULL) AS missing_roles
FROM {{sources/parsed_files}}
