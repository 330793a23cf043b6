SELECT mes, k.cidade, coalesce(sum(earlier), 0)::DECIMAL(24,2) AS opening,
    sum(if(earlier IS NULL, later, 0))::DECIMAL(24,2) AS gained,
    sum(if(later IS NULL, -earlier, 0))::DECIMAL(24,2) AS lost,
    sum(if(later > earlier, later - earlier, 0))::DECIMAL(24,2) AS expansion,
    sum(if(later < earlier, later - earlier, 0))::DECIMAL(24,2) AS contraction,
    coalesce(sum(later), 0)::DECIMAL(24,2) AS closing
FROM (
    SELECT mes, idcontrato, valor AS earlier
    FROM monthly_steps s JOIN positions p ON p.data = s.previous_day AND active
)
FULL JOIN (
    SELECT mes, idcontrato, valor AS later FROM monthly_steps JOIN positions USING (data)
    WHERE active
) USING (mes, idcontrato)
LEFT JOIN contratos k ON k.id = idcontrato
GROUP BY ALL
