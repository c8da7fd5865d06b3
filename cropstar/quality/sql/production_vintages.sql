WITH tonnes AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS fetched_in
    FROM {{operators/typed_records}}
    WHERE usable AND campo = 'quantidade_t' AND uf IS NOT NULL
), figures AS (
    SELECT vintage, cod_local, ano, produto, first(valor ORDER BY fetched_at DESC, src_file, src_pos) AS valor
    FROM tonnes JOIN (SELECT DISTINCT fetched_in AS vintage FROM tonnes) ON fetched_in <= vintage
    GROUP BY ALL
)
SELECT vintage, produto, ano, count(*) AS n_places, sum(valor) AS producao_t FROM figures GROUP BY ALL
