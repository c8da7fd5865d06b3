SELECT * FROM {{operators/staged_years}}
QUALIFY count(sk_tempo) OVER (PARTITION BY sk_tempo) = 1 AND ano IS NOT NULL AND decada IS NOT NULL
