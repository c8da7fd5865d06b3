SELECT cod_local, ano, produto, min(seen) AS first_seen, count(known)::INTEGER AS n_known,
       if(count(known) = 4, max(known), NULL) AS complete_at
FROM (SELECT cod_local, ano, produto, campo, min(fetched_at) AS seen,
             min(fetched_at) FILTER (valor IS NOT NULL) AS known
      FROM {{operators/typed_records}}
      WHERE usable
      GROUP BY ALL)
GROUP BY cod_local, ano, produto
