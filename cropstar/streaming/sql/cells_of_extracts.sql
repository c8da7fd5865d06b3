WITH observations AS {{sources/fetched_records}}
SELECT * FROM {{operators/cells}}
