SELECT * EXCLUDE (fetched_at) FROM {{sources/fetched_records}}
