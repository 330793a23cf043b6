WITH lives AS (
    SELECT mes, min(mes) OVER (PARTITION BY idcontrato) AS cohort
    FROM positions JOIN closing_days USING (data) WHERE active
),
counted AS (
    SELECT cohort, mes, count(*) AS contracts FROM lives GROUP BY ALL
)
SELECT begun.cohort, c.mes, date_diff('month', begun.cohort, c.mes)::INT AS months_on,
    coalesce(later.contracts, 0) AS active, active / begun.contracts AS retention
FROM counted begun
JOIN closing_days c ON c.mes >= begun.cohort
LEFT JOIN counted later ON later.cohort = begun.cohort AND later.mes = c.mes
WHERE begun.mes = begun.cohort
