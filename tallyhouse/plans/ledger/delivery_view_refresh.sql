SELECT mes, natureza, item, count(*) AS entries, sum(valor)::DECIMAL(24,2) AS valor,
    NULL::DECIMAL(24,2) AS valor_before, true AS refreshed
FROM booked GROUP BY mes, natureza, item
