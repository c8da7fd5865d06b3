WITH counts AS (
    SELECT coluna, 10000 * (cells - filled) AS n, nullif(cells, 0) AS d
    FROM (SELECT count(*) AS cells, count(COLUMNS(* EXCLUDE (perda_area_ha))) FROM {{operators/cells}})
    UNPIVOT (filled FOR coluna IN (COLUMNS(* EXCLUDE (cells))))
)
SELECT coluna, (n // d + (2 * (n % d) + n // d % 2 > d)::INTEGER) / 100 AS pct_nulos FROM counts
