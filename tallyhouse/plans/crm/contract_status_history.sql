WITH numbered AS (
    SELECT *, number - row_number() OVER (PARTITION BY idcontrato, situacao ORDER BY data) AS run
    FROM positions JOIN snapshot_days USING (data)
),
runs AS (
    SELECT idcontrato, situacao, min(data) AS vigente_de, max(data) AS data, count(*) AS snapshots
    FROM numbered GROUP BY idcontrato, situacao, run
)
SELECT idcontrato, vigente_de, situacao, next_day - 1 AS vigente_ate, snapshots,
    next_day IS NULL AS flag_atual
FROM runs JOIN snapshot_days USING (data)
