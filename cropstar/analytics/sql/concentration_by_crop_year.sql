WITH ranked AS (
    SELECT *, row_number() OVER largest_first AS nth, sum(tonnes) OVER largest_first AS running,
           sum(tonnes) OVER (PARTITION BY produto, ano) AS overall
    FROM {{analytics/producers}}
    WINDOW largest_first AS (PARTITION BY produto, ano ORDER BY tonnes DESC, cod_municipio)
)
SELECT produto, ano, count(*) AS n_producers, sum(tonnes) AS total_t,
       sum(tonnes) FILTER (nth <= 50) / total_t AS top_share,
       1 + count(*) FILTER (2 * running <= overall) AS n_to_half,
       sum(running - nth * tonnes) / (n_producers * total_t) AS gini
FROM ranked
GROUP BY produto, ano
