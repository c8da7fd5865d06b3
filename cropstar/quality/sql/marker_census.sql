SELECT ano, produto, campo,
       CASE WHEN valor = 0 THEN 'zero' WHEN valor <> 0 THEN 'number' WHEN v = '-' THEN 'dash'
            WHEN v = '..' THEN 'not_available' WHEN v = '...' THEN 'not_applicable' WHEN v = 'X' THEN 'withheld'
            WHEN v IS NULL OR v IN ('', 'nan') THEN 'blank' ELSE 'junk' END AS kind,
       count(*) AS n
FROM {{operators/kept_records}}
GROUP BY ALL
