WITH names AS (
    SELECT ano, municipio, coalesce(sum(quantidade_t), 0) AS tonnes
    FROM {{operators/flat}}
    GROUP BY ano, municipio
    QUALIFY ano = max(ano) OVER ()
), ranked AS (
    SELECT *, row_number() OVER largest_first AS nth, sum(tonnes) OVER largest_first AS running,
           sum(tonnes) OVER () AS overall
    FROM names
    WINDOW largest_first AS (ORDER BY tonnes DESC, municipio)
)
SELECT ano, count(*) AS n_municipalities, sum(tonnes) AS total_t, sum(tonnes) FILTER (nth <= 50) AS top_t,
       top_t / nullif(total_t, 0) AS share, 1 + count(*) FILTER (2 * running <= overall) AS n_to_half
FROM ranked
GROUP BY ano
