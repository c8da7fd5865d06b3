WITH places AS (SELECT *, count(sk_municipio) OVER (PARTITION BY sk_municipio) AS n FROM {{operators/staged_places}}),
crops AS (SELECT *, count(sk_produto) OVER (PARTITION BY sk_produto) AS n FROM {{operators/staged_crops}}),
years AS (SELECT *, count(sk_tempo) OVER (PARTITION BY sk_tempo) AS n FROM {{operators/staged_years}}),
facts AS (
    SELECT *, count(sk_municipio & sk_produto & sk_tempo) OVER (PARTITION BY sk_municipio, sk_produto, sk_tempo) AS n
    FROM {{operators/staged_facts}}
), counted AS (
    SELECT 'dim_municipio' AS tabela, MAP {
        'not_null:sk_municipio': count(*) - count(sk_municipio),
        'not_null:cod_municipio': count(*) - count(cod_municipio),
        'not_null:municipio': count(*) - count(municipio),
        'not_null:uf': count(*) - count(uf),
        'width:municipio': count(*) FILTER (length(municipio) > 120),
        'width:uf': count(*) FILTER (length(uf) > 2),
        'width:regiao': count(*) FILTER (length(regiao) > 20),
        'primary_key': count(*) FILTER (n > 1)} AS rules
    FROM places
    UNION ALL
    SELECT 'dim_produto', MAP {
        'not_null:sk_produto': count(*) - count(sk_produto),
        'not_null:produto': count(*) - count(produto),
        'not_null:grupo': count(*) - count(grupo),
        'width:produto': count(*) FILTER (length(produto) > 80),
        'width:grupo': count(*) FILTER (length(grupo) > 40),
        'primary_key': count(*) FILTER (n > 1)}
    FROM crops
    UNION ALL
    SELECT 'dim_tempo', MAP {
        'not_null:sk_tempo': count(*) - count(sk_tempo),
        'not_null:ano': count(*) - count(ano),
        'not_null:decada': count(*) - count(decada),
        'primary_key': count(*) FILTER (n > 1)}
    FROM years
    UNION ALL
    SELECT 'fato_producao', MAP {
        'not_null:sk_municipio': count(*) - count(sk_municipio),
        'not_null:sk_produto': count(*) - count(sk_produto),
        'not_null:sk_tempo': count(*) - count(sk_tempo),
        'foreign_key:sk_municipio':
            (SELECT count(sk_municipio) FROM facts ANTI JOIN places USING (sk_municipio)),
        'foreign_key:sk_produto': (SELECT count(sk_produto) FROM facts ANTI JOIN crops USING (sk_produto)),
        'foreign_key:sk_tempo': (SELECT count(sk_tempo) FROM facts ANTI JOIN years USING (sk_tempo)),
        'primary_key': count(*) FILTER (n > 1)}
    FROM facts
)
SELECT tabela, unnest(map_keys(rules)) AS rule, unnest(map_values(rules)) AS violations FROM counted
