WITH monthly AS (
    SELECT conta, id_regional, mes, sum(valor) AS valor FROM booked
    WHERE mes BETWEEN '2025-06-01' AND '2025-12-01' GROUP BY ALL
)
SELECT conta, id_regional, count(*) AS months_booked, max(mes) AS last_month,
    (sign(sum(valor)) * (((abs(sum(valor)) * 200)::HUGEINT + count(*)) // (2 * count(*)))
        ::DECIMAL(24,0) * 0.01)::DECIMAL(24,2) AS suggested
FROM monthly GROUP BY conta, id_regional
HAVING months_booked >= 3 AND last_month < '2025-12-01'
