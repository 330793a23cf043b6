SELECT codigodacidade, target AS mes,
    coalesce(sum(valordocumento) FILTER (i.mes = target), 0)::DECIMAL(24,2) AS actual,
    coalesce(sum(valordocumento) FILTER (i.mes BETWEEN '2024-07-01' AND '2025-06-01'), 0)::DOUBLE
        / 12 AS baseline
FROM (SELECT *, make_date(2025, unnest(range(7, 13)), 1) AS target FROM billable) i
WHERE codigodacidade IS NOT NULL
GROUP BY codigodacidade, target HAVING bool_or(i.mes BETWEEN '2024-01-01' AND '2025-06-01')
