WITH linked AS (
    SELECT *,
        (SELECT count(*) FROM cidade c WHERE c.codigodacidade = i.codigodacidade) AS cities,
        (SELECT count(*) FROM cidade c JOIN regional r ON c.codigo_regional = r.codigo
            WHERE c.codigodacidade = i.codigodacidade) AS places,
        (SELECT count(*) FROM clientes u
            WHERE u.cidade = i.codigodacidade AND u.codigocliente = i.cliente) AS customers
    FROM docreceber i
),
fated AS (
    SELECT *, CASE WHEN d_datafaturamento IS NULL THEN 'no_date'
        WHEN boletoequipamento <> 0 THEN 'equipment' WHEN reparcelamento <> 0 THEN 'reinstalment'
        WHEN cities = 0 THEN 'no_city' WHEN places = 0 THEN 'no_region'
        WHEN customers = 0 THEN 'no_customer' WHEN places * customers > 1 THEN 'multiplied'
        ELSE 'counted' END AS fate
    FROM linked
)
SELECT date_trunc('month', d_datafaturamento)::DATE AS mes, fate, count(*) AS invoices,
    coalesce(sum(valordocumento), 0)::DECIMAL(24,2) AS source_amount,
    coalesce(sum(valordocumento * (places * customers))
        FILTER (fate IN ('multiplied', 'counted')), 0)::DECIMAL(24,2) AS reported_amount
FROM fated GROUP BY ALL
