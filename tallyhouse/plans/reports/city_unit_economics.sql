SELECT mes, id_cidade, active, coalesce(invoiced, 0)::DECIMAL(24,2) AS billed,
    coalesce(spent, 0)::DECIMAL(24,2) AS cost, coalesce(net, 0)::DECIMAL(24,2) AS resultado,
    billed::DOUBLE / nullif(active, 0) AS billed_per_active,
    cost::DOUBLE / nullif(active, 0) AS cost_per_active
FROM (
    SELECT mes, id_cidade, sum(total_clientes_ativos)::BIGINT AS active
    FROM customer_fact JOIN closing_days USING (data) WHERE id_cidade IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT mes, id_cidade, sum(valor_total) AS invoiced FROM revenue_fact GROUP BY ALL)
    USING (mes, id_cidade)
LEFT JOIN (
    SELECT mes, id_cidade, -sum(valor) FILTER (natureza IN ('CUSTO', 'DESPESA')) AS spent,
        sum(valor) AS net
    FROM booked GROUP BY ALL
) USING (mes, id_cidade)
