WITH observations AS {{sources/fetched_records}},
runs AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS run_month, count(*) AS new_files,
           coalesce(sum(len(elements) - 1) FILTER (status = 'ok'), 0)::BIGINT AS new_records
    FROM {{sources/parsed_files}}
    GROUP BY ALL
), offers AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS run_month, min(src_file) AS offered,
           min(min(src_file)) OVER (PARTITION BY cod_local, ano, produto, campo ORDER BY run_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM {{operators/typed_records}}
    WHERE usable
    GROUP BY cod_local, ano, produto, campo, run_month
), counted AS (
    SELECT run_month, new_files, new_records, count(offered) FILTER (held IS NULL) AS inserted,
           count(*) FILTER (offered < held) AS displaced
    FROM runs LEFT JOIN offers USING (run_month)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (ORDER BY run_month))::BIGINT AS stored_rows FROM counted
