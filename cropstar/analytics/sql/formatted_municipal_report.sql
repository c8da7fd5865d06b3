WITH sums AS (
    SELECT cod_municipio, ano, (100 * sum(quantidade_t))::HUGEINT AS q, (100 * sum(area_plantada_ha))::HUGEINT AS p,
           (100 * sum(area_colhida_ha))::HUGEINT AS h
    FROM {{operators/flat}}
    GROUP BY ALL
), fractions AS (
    -- n / d is each figure in units of its last digit.
    SELECT now.cod_municipio, now.ano, unnest(['producao', 'rendimento', 'perda', 'variacao']) AS figure,
           unnest([now.q, 100 * now.q, 1000 * (now.p - now.h), 1000 * (now.q - past.q)]) AS n,
           nullif(unnest([100, now.h, now.p, past.q]), 0) AS d
    FROM sums now LEFT JOIN sums past ON past.cod_municipio = now.cod_municipio AND past.ano = now.ano - 1
), rounded AS (
    SELECT *, if(sign(n) * sign(d) < 0, '-', if(figure = 'variacao', '+', '')) AS prefix, abs(n) // abs(d) AS cut,
           (cut + (2 * (abs(n) % abs(d)) + cut % 2 > abs(d))::INTEGER)::BIGINT AS units
    FROM fractions
), texts AS (
    SELECT *, coalesce(prefix || CASE figure
        WHEN 'producao' THEN replace(format('{:,}', units), ',', '.')
        WHEN 'rendimento' THEN replace(format('{:,}', units // 100), ',', '.') || format(',{:02d}', units % 100)
        ELSE format('{}.{}%', units // 10, units % 10) END, 'n/d') AS text
    FROM rounded
)
SELECT cod_municipio, ano, max(text) FILTER (figure = 'producao') AS producao,
       max(text) FILTER (figure = 'rendimento') AS rendimento, max(text) FILTER (figure = 'perda') AS perda,
       max(text) FILTER (figure = 'variacao') AS variacao
FROM texts
GROUP BY ALL
