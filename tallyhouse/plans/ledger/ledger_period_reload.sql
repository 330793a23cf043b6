SELECT mes, count(*) AS entries, sum(valor)::DECIMAL(24,2) AS valor, 0::BIGINT AS entries_before,
    true AS reloaded
FROM booked GROUP BY mes
