SELECT *, (sum(valor) OVER so_far)::DECIMAL(24,2) AS known_valor,
    sum(entries) OVER so_far / sum(entries) OVER (PARTITION BY mes) AS completeness
FROM (
    SELECT mes, date_diff('month', mes, recebido_em)::INT AS lag_months, count(*) AS entries,
        sum(valor)::DECIMAL(24,2) AS valor
    FROM booked GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY mes ORDER BY lag_months)
