WITH moves AS (
    SELECT data, from_status, to_status, count(*) AS contracts
    FROM (
        SELECT next_day AS data, idcontrato, situacao AS from_status
        FROM positions JOIN snapshot_days USING (data)
    )
    FULL JOIN (SELECT data, idcontrato, situacao AS to_status FROM positions)
        USING (data, idcontrato)
    GROUP BY ALL
)
SELECT data, from_status, to_status, previous_day, contracts,
    CASE WHEN from_status IS NOT NULL
        THEN contracts / sum(contracts) OVER (PARTITION BY data, from_status) END AS from_share
FROM moves JOIN snapshot_days USING (data) WHERE previous_day IS NOT NULL
