SELECT *, variance::DOUBLE / nullif(abs(budget), 0) AS variance_share,
    sum(variance) OVER (PARTITION BY id_item, id_regional, year(mes) ORDER BY mes)::DECIMAL(24,2)
        AS variance_ytd
FROM budget_variances
