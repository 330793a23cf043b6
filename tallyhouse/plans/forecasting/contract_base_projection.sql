WITH RECURSIVE moves AS (
    SELECT a.situacao AS origin, coalesce(b.situacao, 'gone') AS destination,
        count(*) / sum(count(*)) OVER (PARTITION BY a.situacao) AS probability
    FROM monthly_steps s
    JOIN positions a ON a.data = s.previous_day
    LEFT JOIN positions b ON b.data = s.data AND b.idcontrato = a.idcontrato
    GROUP BY a.situacao, b.situacao
),
base AS (
    SELECT k.cidade, 0 AS months_ahead, situacao, count(*)::DOUBLE AS expected
    FROM positions LEFT JOIN contratos k ON k.id = idcontrato
    WHERE data = (SELECT max(data) FROM snapshot_days) GROUP BY ALL
    UNION ALL
    SELECT cidade, months_ahead + 1, coalesce(destination, situacao),
        sum(expected * coalesce(probability, 1))
    FROM base LEFT JOIN moves ON origin = situacao WHERE months_ahead < 12 GROUP BY ALL
)
SELECT cidade, months_ahead, state AS situacao, sum(if(b.situacao = state, expected, 0)) AS expected
FROM (SELECT *, unnest((SELECT list(situacao) || ['gone'] FROM statuses)) AS state FROM base) b
WHERE months_ahead > 0 GROUP BY cidade, months_ahead, state
