SELECT id_item, id_regional, coalesce(sum(forecast), 0) AS projected,
    coalesce(sum(valor_orcado), 0)::DECIMAL(24,2) AS budget, projected - budget AS gap,
    gap / nullif(abs(budget), 0) AS gap_share
FROM (SELECT * FROM trend_forecasts UNION ALL BY NAME SELECT * FROM orcamento)
WHERE mes BETWEEN '2026-01-01' AND '2026-06-30' AND id_item IS NOT NULL AND id_regional IS NOT NULL
GROUP BY id_item, id_regional
