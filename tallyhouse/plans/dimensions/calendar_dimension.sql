WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(data)), 1, 1),
        make_date(year(max(data)), 12, 31), INTERVAL 1 DAY))::DATE AS data
    FROM (
        SELECT data FROM read_entries
        UNION ALL SELECT dataposicao FROM pacotesdiarios
        UNION ALL SELECT d_datafaturamento FROM docreceber
    )
)
SELECT strftime(data, '%Y%m%d')::BIGINT AS id_tempo, data, year(data)::INT AS ano,
    month(data)::INT AS numero_mes,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(data)] AS nome_mes,
    day(data)::INT AS dia
FROM days
