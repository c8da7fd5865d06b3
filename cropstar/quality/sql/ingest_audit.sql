WITH clean AS {{operators/kept_records}}, cells AS {{operators/cells}}
SELECT 'file_records' AS metric, src_file AS item, count(*) AS n FROM observations GROUP BY src_file
UNION ALL SELECT 'variable', campo, count(*) FROM clean GROUP BY campo
UNION ALL SELECT 'crop', produto, count(*) FROM clean GROUP BY produto
UNION ALL SELECT 'raw_rows', 'all', count(*) FROM observations
UNION ALL SELECT 'clean_rows', 'all', count(*) FROM clean
UNION ALL SELECT 'discarded_rows', 'all', (SELECT count(*) FROM observations) - count(*) FROM clean
UNION ALL SELECT 'cells', 'all', count(*) FROM cells
UNION ALL SELECT 'flagged_cells', 'all', count(*) FROM cells WHERE flag_area_inconsistente
