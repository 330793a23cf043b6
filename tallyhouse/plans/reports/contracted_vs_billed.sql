SELECT mes, cidade, codigocliente, coalesce(worth, 0)::DECIMAL(24,2) AS expected,
    coalesce(invoiced, 0)::DECIMAL(24,2) AS billed,
    (billed - expected)::DECIMAL(24,2) AS difference,
    CASE WHEN invoiced IS NULL THEN 'unbilled' WHEN worth IS NULL THEN 'uncontracted'
        WHEN difference < 0 THEN 'underbilled' ELSE 'overbilled' END AS finding
FROM (
    SELECT mes, k.cidade, codigodocliente AS codigocliente, sum(valor) AS worth
    FROM monthly_steps s JOIN positions p ON p.data = s.previous_day AND active
    JOIN contratos k ON k.id = idcontrato GROUP BY ALL
)
FULL JOIN (
    SELECT mes, codigodacidade AS cidade, cliente AS codigocliente,
        coalesce(sum(valordocumento), 0) AS invoiced
    FROM billable JOIN monthly_steps USING (mes) GROUP BY ALL
) USING (mes, cidade, codigocliente)
WHERE difference <> 0 AND cidade IS NOT NULL AND codigocliente IS NOT NULL
