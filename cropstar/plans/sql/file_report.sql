WITH observations AS {{sources/fetched_records}}, outcomes AS (
    SELECT typed.*,
           CASE WHEN reason IN ('unknown_variable', 'bad_key') THEN 'unusable' WHEN reason = 'duplicate' THEN reason
                WHEN reason IS NULL THEN 'used' ELSE 'dropped' END AS outcome
    FROM {{operators/typed_records}} typed LEFT JOIN {{quality/rejected_observations}} rejected USING (src_file, src_pos)
)
SELECT src_file, status, count(outcome) AS n_records,
       count(*) FILTER (outcome = 'unusable') AS n_unusable, count(*) FILTER (outcome = 'duplicate') AS n_duplicate,
       count(*) FILTER (outcome = 'dropped') AS n_dropped, count(*) FILTER (outcome = 'used') AS n_used,
       count(DISTINCT (cod_local, ano, produto)) FILTER (outcome = 'used') AS n_facts,
       coalesce(list_sort(list(DISTINCT campo) FILTER (outcome IN ('dropped', 'used'))), []) AS variables,
       coalesce(list_sort(list(DISTINCT produto) FILTER (outcome IN ('dropped', 'used'))), []) AS crops
FROM {{sources/file_audit}} files LEFT JOIN outcomes USING (src_file)
GROUP BY src_file, status
