WITH RECURSIVE series AS (
    SELECT id_item, id_cidade, list(valor::DOUBLE ORDER BY t) AS y FROM city_series GROUP BY ALL
),
states AS (
    SELECT id_item, id_cidade, y, 12 AS seen, list_avg(y[1:12]) AS level,
        (list_avg(y[13:24]) - level) / 12 AS trend, [v - level FOR v IN y[1:12]] AS seasons
    FROM series
    UNION ALL
    SELECT id_item, id_cidade, y, seen + 1,
        0.3 * (y[seen + 1] - seasons[seen - 11]) + 0.7 * (level + trend) AS new_level,
        0.05 * (new_level - level) + 0.95 * trend,
        list_append(seasons, 0.2 * (y[seen + 1] - new_level) + 0.8 * seasons[seen - 11])
    FROM states WHERE seen < 48
)
SELECT id_item, id_cidade, make_date(2026, ahead, 1) AS mes,
    level + ahead * trend + seasons[36 + ahead] AS forecast
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM states WHERE seen = 48)
