SELECT scope || '_' || period, date_trunc(period, mes)::DATE,
    if(scope = 'city', codigodacidade, NULL), count(*), count(DISTINCT (codigodacidade, cliente))
FROM (
    SELECT *, unnest(['city', 'city', 'all', 'all']) AS scope,
        unnest(['month', 'year', 'month', 'year']) AS period
    FROM billable WHERE codigodacidade IS NOT NULL AND cliente IS NOT NULL
)
GROUP BY ALL ORDER BY ALL
