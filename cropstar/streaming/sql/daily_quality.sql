SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, count(*) AS n_records,
       count(*) FILTER (NOT usable) AS n_unusable, count(*) FILTER (usable AND valor IS NULL) AS n_missing,
       count(*) FILTER (usable AND uf IS NULL) AS n_unknown_state
FROM (SELECT DISTINCT * FROM {{operators/typed_records}})
GROUP BY ALL
