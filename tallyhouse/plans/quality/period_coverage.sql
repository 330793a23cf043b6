SELECT *, coalesce(year(mes) BETWEEN 2022 AND 2026, false) AS in_calendar,
    (date_diff('month', lag(mes) OVER (PARTITION BY source_table ORDER BY mes), mes) - 1)::INT
        AS months_skipped
FROM (
    SELECT source_table, date_trunc('month', data)::DATE AS mes, count(*) AS row_count,
        count(DISTINCT data) AS days_present
    FROM (
        SELECT 'lancamentos' AS source_table, data FROM read_entries
        UNION ALL SELECT 'pacotesdiarios', dataposicao FROM pacotesdiarios
        UNION ALL SELECT 'docreceber', d_datafaturamento FROM docreceber
    )
    GROUP BY ALL
)
