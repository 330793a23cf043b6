SELECT id_item, id_cidade, mes, valor, lag(valor, 1) OVER series AS lag_1,
    lag(valor, 12) OVER series AS lag_12,
    CASE WHEN t >= 2 THEN avg(valor) OVER (series ROWS 2 PRECEDING) END::DOUBLE AS mean_3,
    sum(valor) OVER (PARTITION BY id_item, id_cidade, year(mes) ORDER BY mes)::DECIMAL(24,2) AS ytd
FROM city_series WINDOW series AS (PARTITION BY id_item, id_cidade ORDER BY mes)
