WITH RECURSIVE baskets AS (
    SELECT items, count(*) AS n, sum(count(*)) OVER () AS overall
    FROM (SELECT list_sort(list(DISTINCT produto)) AS items
          FROM {{operators/flat}}
          WHERE area_plantada_ha > 0
          GROUP BY cod_municipio, ano)
    GROUP BY items
), frequent(items, n_baskets, support) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT list_append(subset, crop), sum(n)::BIGINT, sum(n) / overall
    FROM (SELECT frequent.items AS subset, unnest(baskets.items) AS crop, n, overall
          FROM frequent JOIN baskets ON list_has_all(baskets.items, frequent.items))
    WHERE len(subset) = 0 OR crop > subset[-1]
    GROUP BY subset, crop, overall HAVING 20 * sum(n) >= overall
)
SELECT array_to_string(items, ' | ') AS crops, len(items)::INTEGER AS n_crops, n_baskets, support
FROM frequent
WHERE len(items) > 0
