WITH now AS {{analytics/producers}}, past AS (SELECT * REPLACE (ano + 1 AS ano) FROM now)
SELECT produto, ano, count(*) FILTER (past.tonnes IS NULL) AS n_entered,
       count(*) FILTER (now.tonnes IS NULL) AS n_exited, count(now.tonnes - past.tonnes) AS n_continued,
       coalesce(sum(now.tonnes) FILTER (past.tonnes IS NULL), 0) AS entered_t,
       coalesce(sum(past.tonnes) FILTER (now.tonnes IS NULL), 0) AS exited_t,
       coalesce(sum(now.tonnes - past.tonnes), 0) AS continued_change_t
FROM now FULL JOIN past USING (produto, ano, cod_municipio)
WHERE ano IN (SELECT d.ano FROM dim_tempo d) AND ano - 1 IN (SELECT d.ano FROM dim_tempo d)
GROUP BY ALL
