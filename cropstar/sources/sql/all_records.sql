SELECT * FROM {{sources/extract_records}}
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at) FROM observations
