WITH ranked AS (
    SELECT ano, item, -valor AS amount, count(*) OVER line AS n, sum(-valor) OVER line AS whole,
        row_number() OVER ascending AS i, sum(-valor) OVER ascending AS through
    FROM booked WHERE valor < 0
    WINDOW line AS (PARTITION BY ano, item),
        ascending AS (PARTITION BY ano, item ORDER BY -valor, arquivo, linha)
)
SELECT ano, item, n AS entries, whole::DECIMAL(24,2) AS cost,
    sum((amount::DOUBLE / whole) ** 2) AS herfindahl,
    sum((2 * i - n - 1) * amount)::DOUBLE / (n * whole) AS gini,
    count(*) FILTER ((whole - through) * 5 < whole * 4) AS entries_for_80
FROM ranked GROUP BY ano, item, n, whole
