WITH totals AS (
    SELECT id_item, id_regional, mes, sum(valor) AS valor FROM booked
    WHERE id_item IS NOT NULL AND id_regional IS NOT NULL GROUP BY ALL
),
targets AS (
    SELECT DISTINCT cutoff, id_item, id_regional,
        (cutoff + to_months(unnest(range(1, 7))::INT))::DATE AS mes
    FROM (SELECT *, unnest([DATE '2024-12-01', DATE '2025-06-01']) AS cutoff FROM totals) begun
    WHERE begun.mes <= cutoff
)
SELECT t.*, coalesce(this.valor, 0)::DECIMAL(24,2) AS actual,
    coalesce(earlier.valor, 0)::DECIMAL(24,2) AS baseline
FROM targets t
LEFT JOIN totals this USING (id_item, id_regional, mes)
LEFT JOIN totals earlier ON earlier.id_item = t.id_item AND earlier.id_regional = t.id_regional
    AND earlier.mes + INTERVAL 12 MONTH = t.mes
