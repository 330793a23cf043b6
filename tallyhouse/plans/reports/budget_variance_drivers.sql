WITH adverse AS (
    SELECT year(mes)::INT AS ano, id_regional, id_item, sum(variance)::DECIMAL(24,2) AS shortfall,
        count(*) FILTER (variance < 0) AS adverse_months,
        first(mes ORDER BY variance, mes) AS worst_month
    FROM budget_variances
    WHERE mes <= '2025-12-01' AND id_item IS NOT NULL AND id_regional IS NOT NULL
    GROUP BY ALL HAVING shortfall < 0
)
SELECT ano, id_regional, id_item,
    row_number() OVER (PARTITION BY ano, id_regional ORDER BY shortfall, id_item)::INT AS place,
    shortfall AS variance,
    shortfall::DOUBLE / sum(shortfall) OVER (PARTITION BY ano, id_regional) AS shortfall_share,
    adverse_months, worst_month
FROM adverse QUALIFY place <= 5
