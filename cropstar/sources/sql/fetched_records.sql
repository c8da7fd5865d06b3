SELECT src_file, src_pos, element ->> cod_local AS cod_local, element ->> nome_local AS nome_local,
       element ->> variavel AS variavel, element ->> ano AS ano, element ->> produto AS produto,
       element ->> 'V' AS v, fetched_at
FROM (SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS src_pos
      FROM {{sources/parsed_files}}
      WHERE status = 'ok')
WHERE src_pos > 0
