SELECT problem, offender, count(*) AS entries, count(DISTINCT arquivo) AS workbooks,
    coalesce(sum(valor), 0)::DECIMAL(24,2) AS valor
FROM (
    SELECT 'city' AS problem, city_name AS offender, arquivo, valor
    FROM ledger WHERE id_cidade IS NULL
    UNION ALL SELECT 'region', city_name, arquivo, valor
    FROM ledger WHERE id_cidade IS NOT NULL AND id_regcid IS NULL
    UNION ALL SELECT 'account', conta, arquivo, valor FROM ledger ANTI JOIN chart USING (conta)
)
GROUP BY ALL
