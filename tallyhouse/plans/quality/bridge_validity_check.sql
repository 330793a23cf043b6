WITH cities AS (
    SELECT id_cidade, count(*) AS versions, count(*) FILTER (flag_atual) AS current_rows,
        count(*) FILTER (vigente_de IS NULL OR vigente_ate < vigente_de) AS invalid_rows
    FROM dim_regional_cidade WHERE id_cidade IS NOT NULL GROUP BY ALL
),
city_days AS (
    SELECT d.id_cidade, data, count(v.id_regcid) AS covering
    FROM (SELECT id_cidade, DATE '2022-01-01' + unnest(range(1826))::INT AS data FROM cities) d
    LEFT JOIN dim_regional_cidade v ON v.id_cidade = d.id_cidade
        AND data BETWEEN vigente_de AND coalesce(vigente_ate, 'infinity'::DATE)
    GROUP BY ALL
)
SELECT id_cidade, versions, current_rows, invalid_rows,
    count(*) FILTER (covering = 0) AS gap_days, count(*) FILTER (covering > 1) AS overlap_days,
    coalesce(sum(entries) FILTER (covering <> 1), 0)::BIGINT AS exposed_entries,
    current_rows = 1 AND invalid_rows = 0 AND bool_and(covering = 1) AS sound
FROM cities JOIN city_days USING (id_cidade)
LEFT JOIN (SELECT id_cidade, data, count(*) AS entries FROM booked GROUP BY ALL)
    USING (id_cidade, data)
GROUP BY id_cidade, versions, current_rows, invalid_rows
