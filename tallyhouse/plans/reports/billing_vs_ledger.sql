SELECT mes, id_cidade, coalesce(in_ledger, 0)::DECIMAL(24,2) AS booked,
    coalesce(in_crm, 0)::DECIMAL(24,2) AS billed, (booked - billed)::DECIMAL(24,2) AS difference,
    CASE WHEN in_crm IS NULL THEN 'ledger_only' WHEN in_ledger IS NULL THEN 'crm_only'
        WHEN abs(difference) * 20 <= abs(billed) THEN 'agrees' ELSE 'differs' END AS verdict
FROM (
    SELECT mes, id_cidade, sum(valor) AS in_ledger FROM booked
    WHERE natureza = 'RECEITA' GROUP BY ALL
)
FULL JOIN (
    SELECT mes, id_cidade, sum(valor_total) AS in_crm FROM revenue_fact
    WHERE id_tempo IS NOT NULL GROUP BY ALL
) USING (mes, id_cidade)
WHERE id_cidade IS NOT NULL
