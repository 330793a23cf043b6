WITH points AS (
    SELECT conta, id_regional, t, coalesce(valor, 0)::DOUBLE AS y,
        unnest([35, 38, 41, 44]) AS cutoff
    FROM (
        SELECT DISTINCT conta, id_regional, unnest(range(48)) AS t FROM booked
        WHERE ano <= 2024 AND id_regional IS NOT NULL
    )
    JOIN calendar_months USING (t)
    LEFT JOIN (SELECT conta, id_regional, mes, sum(valor) AS valor FROM booked GROUP BY ALL)
        USING (conta, id_regional, mes)
),
fitted AS (
    SELECT *, if(t <= cutoff, y, NULL) AS seen,
        regr_intercept(seen, t) OVER replay + t * regr_slope(seen, t) OVER replay AS line
    FROM points WINDOW replay AS (PARTITION BY conta, id_regional, cutoff)
),
errors AS (
    SELECT conta, id_regional, lag(y, 12) OVER (replay ORDER BY t) - y AS last_year,
        avg(if(t > cutoff - 3, seen, NULL)) OVER replay - y AS recent_mean,
        line + avg(seen - line) OVER (PARTITION BY conta, id_regional, cutoff, t % 12) - y
            AS trend_season
    FROM fitted WINDOW replay AS (PARTITION BY conta, id_regional, cutoff)
    QUALIFY t BETWEEN cutoff + 1 AND cutoff + 3
)
SELECT conta, id_regional, model, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR model IN (last_year, recent_mean, trend_season)) GROUP BY ALL
