WITH arrays AS (
    SELECT src_file, fetched_at,
           CASE WHEN ends_with(src_file, '.json') AND json_valid(body) THEN json_extract(body, '$[*]') END AS items
    FROM raw_extracts
), documents AS (
    SELECT src_file, fetched_at,
           CASE WHEN list_bool_and([json_type(item) = 'OBJECT' FOR item IN items]) THEN items END AS elements
    FROM arrays
), labels AS (
    SELECT src_file, key, place, lower(json_extract_string(header, key)) AS label
    FROM (SELECT src_file, elements[1] AS header, unnest(json_keys(elements[1])) AS key,
                 generate_subscripts(json_keys(elements[1]), 1) AS place
          FROM documents)
), roles AS (
    SELECT src_file,
           arg_min(key, place) FILTER (key LIKE 'D%C' AND label LIKE '%ano%') AS ano,
           coalesce(arg_min(key, place) FILTER (key LIKE 'D%C' AND label LIKE '%município%'),
                    arg_min(key, place) FILTER (key LIKE 'D%C' AND label LIKE '%unidade da federação%'))
               AS cod_local,
           coalesce(arg_min(key, place) FILTER (key LIKE 'D%N' AND label LIKE '%município%'),
                    arg_min(key, place) FILTER (key LIKE 'D%N' AND label LIKE '%unidade da federação%'))
               AS nome_local,
           arg_min(key, place) FILTER (key LIKE 'D%N' AND label LIKE '%produto%') AS produto,
           arg_min(key, place) FILTER (key LIKE 'D%N' AND label LIKE '%variável%') AS variavel
    FROM labels
    GROUP BY src_file
)
SELECT *,
       concat_ws(',', if(ano IS NULL, 'ano', NULL), if(cod_local IS NULL, 'cod_local', NULL),
                 if(nome_local IS NULL, 'nome_local', NULL), if(produto IS NULL, 'produto', NULL),
                 if(variavel IS NULL, 'variavel', NULL)) AS missing,
       CASE WHEN NOT ends_with(src_file, '.json') THEN 'ignored' WHEN elements IS NULL THEN 'malformed'
            WHEN len(elements) = 1 THEN 'empty' WHEN missing <> '' THEN 'unresolved' ELSE 'ok' END AS status
FROM documents LEFT JOIN roles USING (src_file)
