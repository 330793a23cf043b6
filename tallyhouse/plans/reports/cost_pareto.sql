SELECT *, row_number() OVER ranked AS place, cost::DOUBLE / sum(cost) OVER accounts AS cost_share,
    (sum(cost) OVER ranked)::DOUBLE / sum(cost) OVER accounts AS cumulative_share,
    (sum(cost) OVER ranked - cost) * 5 < sum(cost) OVER accounts * 4 AS vital
FROM (SELECT ano, id_regional, conta, -sum(valor)::DECIMAL(24,2) AS cost FROM booked GROUP BY ALL)
WHERE cost > 0
WINDOW accounts AS (PARTITION BY ano, id_regional),
    ranked AS (PARTITION BY ano, id_regional ORDER BY cost DESC, conta)
