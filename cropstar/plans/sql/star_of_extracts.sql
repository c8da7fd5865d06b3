WITH observations AS {{sources/fetched_records}}
SELECT * FROM {{plans/ingested_star}}
