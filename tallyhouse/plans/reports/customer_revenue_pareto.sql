WITH ranked AS (
    SELECT *, row_number() OVER by_billing AS place, sum(billed) OVER by_billing AS through,
        sum(billed) OVER (PARTITION BY ano) AS whole
    FROM (
        SELECT year(mes)::INT AS ano, codigodacidade, cliente,
            sum(valordocumento)::DECIMAL(24,2) AS billed
        FROM billable WHERE codigodacidade IS NOT NULL AND cliente IS NOT NULL GROUP BY ALL
    )
    WHERE billed > 0
    WINDOW by_billing AS (PARTITION BY ano ORDER BY billed DESC, codigodacidade, cliente)
)
SELECT * EXCLUDE (through, whole), through::DOUBLE / whole AS cumulative_share,
    CASE WHEN (through - billed) * 100 < whole * 80 THEN 'A'
        WHEN (through - billed) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc
FROM ranked
