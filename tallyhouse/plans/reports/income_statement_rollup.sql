SELECT mes, (3 - grouping(natureza) - grouping(item) - grouping(detalhe))::INT AS nivel,
    natureza, item, detalhe, count(*) AS entries, sum(valor)::DECIMAL(24,2) AS valor
FROM booked GROUP BY mes, ROLLUP (natureza, item, detalhe)
